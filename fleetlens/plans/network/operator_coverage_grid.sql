-- uses: decoded_messages, flatten_sensors, current_devices
SELECT *,
       (row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY things DESC, messages DESC, operator))::INT AS place
FROM (SELECT floor(2 * latitude)::INT AS cell_lat, floor(2 * longitude)::INT AS cell_lon, operator,
             count(*) AS messages, count(DISTINCT prod_name) AS things
      FROM decoded_messages
      SEMI JOIN flatten_sensors USING (human_name, prod_name)
      JOIN current_devices USING (prod_name)
      WHERE latitude IS NOT NULL AND operator IS NOT NULL
      GROUP BY ALL)
