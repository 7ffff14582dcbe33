-- uses: attach_sensor_name, latest_link_per_sensor, first_link_per_thing, last_unlink_per_thing
SELECT d.*, link_date AS last_link_date, link_operator AS last_link_operator, first_link_date, last_unlink_date
FROM attach_sensor_name d
LEFT JOIN latest_link_per_sensor USING (prod_name)
LEFT JOIN first_link_per_thing USING (prod_name)
LEFT JOIN last_unlink_per_thing USING (prod_name)
