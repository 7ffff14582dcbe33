-- uses: scan_sensors, scan_sensor_histories
SELECT human_name, history.prod_name FROM scan_sensors JOIN scan_sensor_histories history USING (human_name)
