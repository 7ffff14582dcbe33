WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
           len(units) AS n,
           [('0x' || substr(sha256('1:' || coalesce(doc_id::VARCHAR, whole)), 8 * place + 1, 8))::BIGINT
            FOR place IN range(4)] AS draws
    FROM documents
), cut AS (
    SELECT doc_id, whole, n,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
           concat(array_to_string(units[:cuts[1]], '')) AS prefix,
           concat(array_to_string(units[cuts[1] + 1:cuts[2]], '')) AS middle,
           concat(array_to_string(units[cuts[2] + 1:], '')) AS suffix
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
