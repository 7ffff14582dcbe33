-- uses: decoded_messages
WITH readings AS (
    SELECT *, epoch(time_stamp - max(time_stamp) OVER (PARTITION BY human_name, prod_name)) / 86400 AS day
    FROM decoded_messages
    WHERE is_trusted AND isfinite(battery) AND human_name IS NOT NULL AND prod_name IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY human_name, prod_name, time_stamp)
)
SELECT human_name, prod_name, count(*) AS readings, max(time_stamp) AS last_time,
       regr_slope(battery, day) AS volts_per_day, regr_intercept(battery, day) AS fitted_volts,
       greatest((3.3 - fitted_volts) / volts_per_day, 0) AS days_left
FROM readings
GROUP BY human_name, prod_name
HAVING count(*) >= 10 AND volts_per_day < -0.0001
