-- uses: current_devices
WITH serials AS (
    SELECT *, count(*) OVER (PARTITION BY folded) AS holders
    FROM (SELECT *, translate(trim(coalesce(serial_number, ''), ' '),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
          FROM current_devices)
)
SELECT prod_name, 'missing' AS issue, serial_number, NULL::BIGINT AS holders FROM serials WHERE folded = ''
UNION ALL SELECT prod_name, 'no_version', serial_number, holders FROM serials WHERE folded <> '' AND version IS NULL
UNION ALL SELECT prod_name, 'shared', serial_number, holders FROM serials WHERE folded <> '' AND holders > 1
