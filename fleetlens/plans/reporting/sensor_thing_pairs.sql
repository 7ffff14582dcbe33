-- uses: explode_sensor_things
SELECT human_name, prod_name FROM sensors JOIN explode_sensor_things USING (human_name)
