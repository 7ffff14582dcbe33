-- uses: flatten_sensors, explode_sensor_things
WITH active AS (
    SELECT human_name, prod_name FROM flatten_sensors WHERE human_name IS NOT NULL AND prod_name IS NOT NULL
)
SELECT 'thing_without_id' AS issue, NULL::VARCHAR AS human_name, NULL::VARCHAR AS prod_name FROM things WHERE id IS NULL
UNION SELECT 'sensor_without_name', NULL, NULL FROM sensors WHERE human_name IS NULL
UNION SELECT 'repeated_thing', NULL, id FROM things GROUP BY id HAVING count(id) > 1
UNION SELECT 'repeated_sensor', human_name, NULL FROM sensors GROUP BY human_name HAVING count(human_name) > 1
UNION SELECT 'missing_detail', human_name, NULL
      FROM sensors ANTI JOIN sensor_details USING (human_name) WHERE human_name IS NOT NULL
UNION SELECT 'shared_active_thing', NULL, prod_name FROM active GROUP BY prod_name HAVING count(DISTINCT human_name) > 1
UNION SELECT 'active_not_in_history', * FROM active ANTI JOIN explode_sensor_things USING (human_name, prod_name)
UNION SELECT 'unknown_thing', *
      FROM (SELECT * FROM active UNION SELECT * FROM explode_sensor_things) ANTI JOIN things ON id = prod_name
