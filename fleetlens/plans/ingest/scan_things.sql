-- uses: exported_records
SELECT response_id, position,
       fields['id'] AS prod_name,
       fields['current_value.reported.SERIAL_NUMBER'] AS serial_number,
       fields['created_at'] AS production_date,
       fields['updated_at'] AS updated_at,
       fields['current_value.reported.COORDINATES_LAT'] AS latitude,
       fields['current_value.reported.COORDINATES_LON'] AS longitude,
       fields['status'] AS status
FROM exported_records
WHERE endpoint = 'things'
