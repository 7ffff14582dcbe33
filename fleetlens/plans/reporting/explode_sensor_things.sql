SELECT human_name, entry.id AS prod_name
FROM (SELECT human_name, unnest(sensor.all_things) AS entry FROM sensor_details)
WHERE entry.id IS NOT NULL
