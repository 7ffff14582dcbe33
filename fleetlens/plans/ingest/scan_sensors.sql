-- uses: exported_records
SELECT response_id, position, fields['human_name'] AS human_name, fields['thing_active.id'] AS prod_name,
       fields['status'] AS status
FROM exported_records
WHERE endpoint = 'sensors'
