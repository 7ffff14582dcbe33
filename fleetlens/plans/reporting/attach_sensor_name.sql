-- uses: device_catalog, flatten_sensors
SELECT d.*, s.human_name
FROM device_catalog d LEFT JOIN flatten_sensors s ON d.prod_name IS NOT DISTINCT FROM s.prod_name
