-- uses: device_catalog
SELECT prod_name, serial_number, version FROM device_catalog
