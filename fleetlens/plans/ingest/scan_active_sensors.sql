-- uses: exported_records
SELECT response_id, position, fields['human_name'] AS human_name, fields['thing_active.id'] AS prod_name
FROM exported_records
WHERE endpoint = 'active_sensors'
