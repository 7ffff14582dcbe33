WITH parsed AS (
    SELECT *, if(json_valid(line), line, NULL)::JSON AS document FROM (SELECT DISTINCT * FROM payload_lines)
), split AS (
    SELECT *,
           [if(json_type(document, key) = 'VARCHAR', document ->> key, NULL)
            FOR key IN ['$.id', '$.human_name', '$.time_stamp', '$.image']] AS texts,
           [if(json_type(document, key) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(document ->> key AS DOUBLE), NULL)
            FOR key IN ['$.hauteur', '$.temperature', '$.battery']] AS numbers
    FROM parsed
), typed AS (
    SELECT seq, texts[1] AS id, texts[2] AS human_name, try_strptime(texts[3], '%Y-%m-%dT%H:%M:%SZ') AS time_stamp,
           nullif((document -> '$.qnwinfo')::VARCHAR, 'null') AS qnwinfo, received_at,
           numbers[1] AS hauteur, numbers[2] AS temperature, texts[4] AS image, numbers[3] AS battery,
           line, document, texts[3] AS written_time
    FROM split
)
SELECT * EXCLUDE (document, written_time),
       CASE WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'wrong_shape'
            WHEN id IS NULL OR human_name IS NULL THEN 'no_key'
            WHEN time_stamp IS NULL OR strftime(time_stamp, '%Y-%m-%dT%H:%M:%SZ') <> written_time THEN 'bad_time'
       END AS reason
FROM typed
