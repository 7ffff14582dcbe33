WITH weeks AS (
    SELECT DISTINCT id, date_trunc('week', received_at)::DATE AS week FROM payloads
), followed AS (
    SELECT id, cohort_week,
           unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7))::INT AS weeks_since
    FROM (SELECT id, min(week) AS cohort_week FROM weeks WHERE id IS NOT NULL GROUP BY id)
)
SELECT cohort_week, weeks_since, count(*) AS cohort_size, count(week) AS reporting, count(week) / count(*) AS retention
FROM followed f LEFT JOIN weeks w ON w.id = f.id AND week = cohort_week + 7 * weeks_since
GROUP BY cohort_week, weeks_since
