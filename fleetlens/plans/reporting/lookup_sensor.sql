WITH records AS (
    SELECT human_name, coalesce([entry.id FOR entry IN sensor.all_things IF entry.id IS NOT NULL], []) AS ids
    FROM sensor_details
)
SELECT human_name, ids IS NOT NULL AS found, len(ids) AS entries,
       if(ids IS NULL, NULL, coalesce(array_to_string(ids, ','), '')) AS thing_ids
FROM (SELECT DISTINCT human_name FROM sensors WHERE human_name IS NOT NULL AND thing_active.id IS NULL)
LEFT JOIN records USING (human_name)
