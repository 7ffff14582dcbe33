-- uses: device_catalog, last_unlink_per_thing
SELECT * FROM device_catalog LEFT JOIN last_unlink_per_thing USING (prod_name)
