WITH newest AS (
    SELECT id, status, updated_at, created_at,
           current_value.reported.SERIAL_NUMBER AS serial_number,
           current_value.reported.COORDINATES_LAT AS lat,
           current_value.reported.COORDINATES_LON AS lon
    FROM things
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, serial_number DESC NULLS LAST,
                 created_at DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
), parsed AS (
    SELECT *,
           nullif(regexp_extract(serial_number, 'muvtx_([0-9]{3})_', 1), '') AS model,
           if(regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?'), try_cast(lat AS DOUBLE), NULL) AS north,
           if(regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?'), try_cast(lon AS DOUBLE), NULL) AS east,
           abs(north) <= 90 AND abs(east) <= 180 AND NOT (north = 0 AND east = 0) AS is_located
    FROM newest
)
SELECT id AS prod_name, serial_number, model[2] || '.' || model[3] AS version, status, updated_at,
       try_cast(regexp_extract(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS production_day,
       if(is_located, north, NULL) AS latitude,
       if(is_located, east, NULL) AS longitude
FROM parsed
