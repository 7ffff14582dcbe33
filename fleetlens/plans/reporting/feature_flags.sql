-- uses: device_catalog
SELECT prod_name, version, hauteur, temperature, image FROM device_catalog
