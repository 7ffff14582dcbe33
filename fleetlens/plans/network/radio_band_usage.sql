-- uses: decoded_messages
WITH radio AS (
    SELECT id, operator,
           regexp_extract(reply, '\+QNWINFO:[[:space:]]*"([^"]*)","[0-9]{5}",("([^"]*)")?',
                          ['access', 'quoted_band', 'band']) AS fields
    FROM decoded_messages
    WHERE id IS NOT NULL AND plmn_code IS NOT NULL
)
SELECT operator, fields.access AS access, if(fields.quoted_band <> '', fields.band, NULL) AS band,
       count(*) AS messages, count(DISTINCT id) AS things,
       count(DISTINCT id) FILTER (accesses = 1) AS single_access_things
FROM radio JOIN (SELECT id, count(DISTINCT fields.access) AS accesses FROM radio GROUP BY id) USING (id)
GROUP BY ALL
