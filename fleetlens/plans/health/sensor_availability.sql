WITH heard AS (
    SELECT DISTINCT human_name, received_at::DATE AS day, true AS was_heard FROM payloads
), expected AS (
    SELECT human_name, unnest(generate_series(first_day, (SELECT max(day) FROM heard), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT human_name, min(day) AS first_day FROM heard SEMI JOIN sensors USING (human_name) GROUP BY human_name)
), runs AS (
    SELECT human_name, month, count(*) AS days, count(was_heard) AS days_heard
    FROM (SELECT *, date_trunc('month', day)::DATE AS month,
                 count(was_heard) OVER (PARTITION BY human_name ORDER BY day) AS run
          FROM expected LEFT JOIN heard USING (human_name, day))
    GROUP BY human_name, month, run
)
SELECT human_name, month, sum(days)::INT AS days_expected, sum(days_heard)::INT AS days_heard,
       sum(days_heard) / sum(days) AS availability, max(days - days_heard)::INT AS longest_silence
FROM runs
GROUP BY human_name, month
