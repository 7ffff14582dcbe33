-- uses: sensor_thing_pairs, pair_payload_bounds
SELECT human_name, prod_name, first_time AS link_date, first_operator AS link_operator, last_time AS unlink_date
FROM sensor_thing_pairs LEFT JOIN pair_payload_bounds USING (human_name, prod_name)
