-- uses: exported_payloads
WITH payloads AS (SELECT * FROM exported_payloads)
SELECT * FROM (${decoded_messages})
