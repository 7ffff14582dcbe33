-- uses: current_devices, latest_updates
WITH applied AS (
    SELECT prod_name, u.serial_number, u.version, u.status, u.updated_at,
           if(d.prod_name IS NULL, 'inserted', 'updated') AS action
    FROM latest_updates u LEFT JOIN current_devices d USING (prod_name)
    WHERE d.prod_name IS NULL OR u.updated_at > d.updated_at OR (u.updated_at IS NOT NULL AND d.updated_at IS NULL)
), merged AS (
    SELECT * FROM applied
    UNION ALL
    SELECT prod_name, serial_number, version, status, updated_at, 'kept'
    FROM current_devices ANTI JOIN applied USING (prod_name)
)
SELECT prod_name, serial_number, version,
       if(version IS NOT NULL, 'Oui', 'Non') AS hauteur,
       if(version >= '2.1', 'Oui', 'Non') AS temperature,
       if(version IS NOT NULL, 'Oui', 'Non') AS image,
       status, updated_at, action
FROM merged
