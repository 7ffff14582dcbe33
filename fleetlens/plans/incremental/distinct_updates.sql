SELECT id AS prod_name, update_id, changed_at, status, updated_at, serial_number,
       model[2] || '.' || model[3] AS version
FROM (SELECT DISTINCT *, current_value.reported.SERIAL_NUMBER AS serial_number,
             nullif(regexp_extract(serial_number, 'muvtx_([0-9]{3})_', 1), '') AS model
      FROM thing_updates)
WHERE id IS NOT NULL
