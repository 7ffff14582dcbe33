-- uses: device_catalog, first_link_per_thing
SELECT * FROM device_catalog LEFT JOIN first_link_per_thing USING (prod_name)
