WITH RECURSIVE texts AS (
    SELECT DISTINCT 'payload_lines' AS source, seq AS record_id, line AS text FROM payload_lines
    UNION ALL
    SELECT endpoint, response_id, body FROM registry_responses WHERE http_status < 400
), nodes (source, record_id, path, node) AS (
    SELECT source, record_id, '$', if(json_valid(text), text, NULL)::JSON FROM texts WHERE json_valid(text)
    UNION ALL
    SELECT source, record_id, path || member.step, coalesce(member.node, 'null')
    FROM (SELECT *, unnest([{'step': '.' || keys[n], 'node': members[n]}
                            FOR n IN range(1, len(keys) + 1) IF NOT list_contains(keys[n + 1:], keys[n])]
                           || [{'step': '[]', 'node': element} FOR element IN elements]) AS member
          FROM (SELECT source, record_id, path, json_keys(node) AS keys, json_extract(node, '$.*') AS members,
                       json_extract(node, '$[*]') AS elements
                FROM nodes))
), typed AS (
    SELECT *, CASE json_type(node) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM nodes
)
SELECT source, path, json_type, count(*) AS occurrences, count(DISTINCT record_id) AS documents,
       count(nullif(json_type, 'null')) OVER (PARTITION BY source, path) > 1 AS mixed
FROM typed
GROUP BY source, path, json_type
