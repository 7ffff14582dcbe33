-- uses: scan_sensors
SELECT human_name FROM scan_sensors WHERE human_name IS NOT NULL
EXCEPT
SELECT human_name FROM checked_responses WHERE endpoint = 'sensor' AND reason IS NULL
