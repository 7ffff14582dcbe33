-- uses: checked_responses, checked_lines
SELECT 'registry_responses' AS source, response_id AS record_id, reason, body AS raw
FROM checked_responses
WHERE reason IS NOT NULL
UNION ALL
SELECT 'payload_lines', seq, reason, line FROM checked_lines WHERE reason IS NOT NULL
