-- uses: decoded_messages
WITH flagged AS (
    SELECT human_name, prod_name, time_stamp,
           time_stamp > lag(time_stamp) OVER (PARTITION BY human_name, prod_name ORDER BY time_stamp) + INTERVAL 72 HOUR
               AS follows_pause
    FROM decoded_messages
    WHERE is_trusted AND human_name IS NOT NULL AND prod_name IS NOT NULL
)
SELECT human_name, prod_name, min(time_stamp) AS session_start, max(time_stamp) AS session_end, count(*) AS messages
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY human_name, prod_name ORDER BY time_stamp) AS session
      FROM flagged)
GROUP BY human_name, prod_name, session
