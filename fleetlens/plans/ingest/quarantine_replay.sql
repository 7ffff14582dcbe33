-- uses: checked_lines
WITH payloads AS (
    SELECT * FROM checked_lines WHERE reason = 'bad_time'
), spelt AS (
    SELECT seq, id, human_name, operator, coalesce(json_type(line, '$.time_stamp'), 'NULL') AS kind,
           line ->> '$.time_stamp' AS text, try_cast(text AS DECIMAL(30, 12)) AS number,
           regexp_extract(text, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)'
                                || '(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?$', ['local', 'sign', 'shift']) AS iso
    FROM (${decoded_messages})
), formed AS (
    SELECT *,
           CASE WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND number >= 0
                    THEN if(number < 100000000000, 'seconds', 'milliseconds')
                WHEN kind = 'VARCHAR' AND iso.local <> '' THEN 'iso'
                WHEN kind = 'VARCHAR' AND regexp_full_match(text, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d')
                    THEN 'day_first'
           END AS shape,
           CASE shape WHEN 'seconds' THEN make_timestamp(try_cast(floor(number * 1000000) AS BIGINT))
                      WHEN 'milliseconds' THEN make_timestamp(try_cast(floor(number * 1000) AS BIGINT))
                      WHEN 'day_first' THEN try_strptime(text, '%d/%m/%Y %H:%M')
                      WHEN 'iso' THEN try_cast(iso.local[:26] AS TIMESTAMP) + if(iso.sign = '-', 1, -1)
                                      * coalesce(try_cast(nullif(iso.shift, '') || ':00' AS INTERVAL), INTERVAL 0 DAY)
           END AS moment,
           year(moment) BETWEEN 1970 AND 9999 AS is_readable
    FROM spelt
)
SELECT seq, id, human_name, if(kind = 'NULL', 'missing', if(is_readable, shape, 'unreadable')) AS form,
       if(is_readable, moment, NULL) AS time_stamp, operator
FROM formed
