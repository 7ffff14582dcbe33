-- uses: device_catalog, latest_link_per_sensor
SELECT d.*, link_date AS last_link_date, link_operator AS last_link_operator
FROM device_catalog d LEFT JOIN latest_link_per_sensor USING (prod_name)
