SELECT id AS prod_name,
       current_value.reported.SERIAL_NUMBER AS serial_number,
       created_at AS production_date,
       updated_at,
       current_value.reported.COORDINATES_LAT AS latitude,
       current_value.reported.COORDINATES_LON AS longitude
FROM things
