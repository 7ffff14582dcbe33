-- uses: exported_payloads
SELECT *, false AS is_new FROM (SELECT DISTINCT ON (seq) * FROM payloads)
UNION ALL BY NAME
SELECT *, true AS is_new FROM exported_payloads WHERE seq NOT IN (SELECT seq FROM payloads)
