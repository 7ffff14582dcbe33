-- The edit distance counts bytes here, so each pair of names is first respelt with one byte per character.
WITH unknown AS (
    SELECT human_name, count(DISTINCT seq) AS messages,
           trim(replace(lower(nfc_normalize(human_name)), '_', '-'), ' ') AS probe
    FROM payloads ANTI JOIN sensors USING (human_name)
    WHERE human_name IS NOT NULL
    GROUP BY human_name
), registered AS (
    SELECT DISTINCT human_name AS suggestion, trim(replace(lower(nfc_normalize(human_name)), '_', '-'), ' ') AS entry
    FROM sensors
), compared AS (
    SELECT human_name, suggestion, array_to_string(list_distinct(split(probe || entry, '')), '') AS letters,
           levenshtein(translate(probe, letters, bytes), translate(entry, letters, bytes))::INT AS distance
    FROM unknown JOIN registered ON abs(length(probe) - length(entry)) <= 2,
         (SELECT string_agg(chr(n::INT), '') AS bytes FROM range(1, 128) codes (n))
)
SELECT human_name, messages, suggestion, distance
FROM unknown LEFT JOIN (FROM compared WHERE distance <= 2) USING (human_name)
QUALIFY row_number() OVER (PARTITION BY human_name ORDER BY distance, suggestion) = 1
