-- uses: decoded_messages, current_devices
SELECT prod_name, capability, version,
       if(if(capability = 'temperature', version >= '2.1', version IS NOT NULL), 'Oui', 'Non') AS flag,
       count(*) AS messages, count(*) FILTER (has_value) AS delivered
FROM (SELECT prod_name, unnest(['hauteur', 'temperature', 'image']) AS capability,
             unnest([isfinite(hauteur), isfinite(temperature), image <> '']) AS has_value
      FROM decoded_messages)
JOIN current_devices USING (prod_name)
GROUP BY prod_name, capability, version
HAVING (flag = 'Oui') = (delivered = 0)
