-- uses: current_devices, flatten_sensors
WITH candidates AS (
    SELECT b.prod_name, s.prod_name AS spare,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(s.latitude - b.latitude) / 2) ** 2
               + cos(radians(s.latitude)) * cos(radians(b.latitude))
                 * sin(radians(s.longitude - b.longitude) / 2) ** 2))) AS metres
    FROM current_devices b
    JOIN (SELECT * FROM current_devices ANTI JOIN flatten_sensors USING (prod_name) WHERE status = 'In stock') s
        ON s.latitude BETWEEN b.latitude - 0.5 AND b.latitude + 0.5
    WHERE b.status = 'Out of order' AND (b.version IS NULL OR s.version >= if(b.version >= '2.1', '2.1', '0.0'))
), nearest AS (
    SELECT prod_name, spare, round(metres)::BIGINT AS distance_m
    FROM candidates
    WHERE metres <= 50000
    QUALIFY row_number() OVER (PARTITION BY prod_name ORDER BY distance_m, spare) = 1
)
SELECT prod_name, spare, distance_m
FROM current_devices LEFT JOIN nearest USING (prod_name)
WHERE status = 'Out of order'
