-- uses: latest_updates
SELECT prod_name, update_id, changed_at, status, serial_number, version,
       if(version IS NOT NULL, 'Oui', 'Non') AS hauteur,
       if(version >= '2.1', 'Oui', 'Non') AS temperature,
       if(version IS NOT NULL, 'Oui', 'Non') AS image,
       if(status = 'Out of order', updated_at, NULL) AS deactivation_date
FROM latest_updates
