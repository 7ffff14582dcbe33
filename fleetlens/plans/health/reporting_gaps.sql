-- uses: decoded_messages
WITH intervals AS (
    SELECT human_name, prod_name,
           lag(time_stamp) OVER (PARTITION BY human_name, prod_name ORDER BY time_stamp) AS gap_start,
           time_stamp AS gap_end, date_diff('microsecond', gap_start, gap_end) AS length
    FROM (SELECT DISTINCT human_name, prod_name, time_stamp FROM decoded_messages
          WHERE is_trusted AND human_name IS NOT NULL AND prod_name IS NOT NULL)
)
SELECT human_name, prod_name, gap_start, gap_end, length / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM intervals
JOIN (SELECT human_name, prod_name, quantile_disc(length, 0.5) AS usual FROM intervals GROUP BY ALL)
    USING (human_name, prod_name)
WHERE length > 3 * usual AND length > 3.6e9
