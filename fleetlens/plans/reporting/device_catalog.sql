-- uses: flatten_things
SELECT *,
       if(version IS NOT NULL, 'Oui', 'Non') AS hauteur,
       if(version >= '2.1', 'Oui', 'Non') AS temperature,
       if(version IS NOT NULL, 'Oui', 'Non') AS image
FROM (SELECT * EXCLUDE (model), model[2] || '.' || model[3] AS version
      FROM (SELECT *, nullif(regexp_extract(serial_number, 'muvtx_([0-9]{3})_', 1), '') AS model FROM flatten_things))
