-- uses: decoded_messages, sensor_thing_pairs, current_devices
WITH readings AS (
    SELECT * FROM decoded_messages SEMI JOIN sensor_thing_pairs USING (human_name, prod_name)
    WHERE is_trusted
    QUALIFY seq = min(seq) OVER (PARTITION BY human_name, prod_name, time_stamp)
)
SELECT human_name, time_stamp::DATE AS day, count(*) AS messages, count(DISTINCT prod_name) AS things,
       count(*) FILTER (version IS NOT NULL AND image <> '') AS images,
       quantile_disc(hauteur, 0.5) FILTER (version IS NOT NULL AND isfinite(hauteur)) AS hauteur_median,
       min(temperature) FILTER (version >= '2.1' AND isfinite(temperature)) AS temperature_min,
       max(temperature) FILTER (version >= '2.1' AND isfinite(temperature)) AS temperature_max
FROM readings LEFT JOIN current_devices USING (prod_name)
GROUP BY human_name, day
