-- uses: device_lives, current_devices
WITH aged AS (
    SELECT version, status, (last_day - first_day)::INT AS age_days
    FROM current_devices JOIN device_lives USING (prod_name)
), steps AS (
    SELECT version, age_days,
           (SELECT count(*) FROM aged b WHERE b.version IS NOT DISTINCT FROM a.version AND b.age_days >= a.age_days)
               AS at_risk,
           count(*) AS failures
    FROM aged a
    WHERE status = 'Out of order'
    GROUP BY version, age_days
)
SELECT *, product((at_risk - failures) / at_risk) OVER (PARTITION BY version ORDER BY age_days) AS survival FROM steps
