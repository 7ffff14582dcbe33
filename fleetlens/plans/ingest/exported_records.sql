-- uses: checked_responses
WITH lists AS (
    SELECT response_id, endpoint, human_name,
           CASE endpoint WHEN 'things' THEN json_extract(document, '$[*]')
                         WHEN 'sensor' THEN json_extract(document, '$.sensor.all_things[*]')
                         ELSE json_extract(document, '$.data[*]') END AS records
    FROM checked_responses
    WHERE reason IS NULL
), records AS (
    SELECT * EXCLUDE (records), (generate_subscripts(records, 1) - 1)::INT AS position, unnest(records) AS record
    FROM lists
)
SELECT response_id, endpoint, human_name, position,
       map_from_entries([(path, if(json_type(record, '$.' || path) = 'VARCHAR', record ->> ('$.' || path), NULL))
                         FOR path IN ['id', 'created_at', 'updated_at', 'status', 'human_name', 'thing_active.id',
                                      'current_value.reported.SERIAL_NUMBER',
                                      'current_value.reported.COORDINATES_LAT',
                                      'current_value.reported.COORDINATES_LON']]) AS fields
FROM records
WHERE json_type(record) = 'OBJECT'
