-- uses: decoded_messages
WITH daily AS (
    SELECT operator, received_at::DATE AS day, count(DISTINCT id) AS heard
    FROM decoded_messages
    WHERE id IS NOT NULL AND operator IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT operator, unnest((SELECT generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY)
                             FROM payloads))::DATE AS day
    FROM (SELECT DISTINCT operator FROM daily)
)
SELECT operator, day, coalesce(heard, 0) AS things, avg(coalesce(heard, 0)) OVER w AS usual_things
FROM calendar LEFT JOIN daily USING (operator, day)
WINDOW w AS (PARTITION BY operator ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 7 AND usual_things >= 5 AND things < usual_things / 2
