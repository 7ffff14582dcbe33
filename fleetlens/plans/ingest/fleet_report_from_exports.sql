-- uses: scan_things, scan_sensors, scan_sensor_histories, merged_payloads
WITH things AS (
    SELECT prod_name AS id, production_date AS created_at, updated_at,
           {'reported': {'SERIAL_NUMBER': serial_number, 'COORDINATES_LAT': latitude, 'COORDINATES_LON': longitude}}
               AS current_value
    FROM scan_things
), sensors AS (
    SELECT human_name, {'id': prod_name} AS thing_active FROM scan_sensors
), sensor_details AS (
    SELECT human_name, {'all_things': list({'id': prod_name})} AS sensor FROM scan_sensor_histories GROUP BY human_name
), payloads AS (
    SELECT * FROM merged_payloads
)
SELECT * FROM (${fleet_report})
