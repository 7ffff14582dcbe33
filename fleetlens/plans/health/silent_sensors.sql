WITH last_message AS (
    SELECT human_name, received_at AS last_received, id AS last_thing,
           date_diff('microsecond', received_at, (SELECT max(received_at) FROM payloads)) / 3.6e9 AS silent_hours
    FROM payloads
    QUALIFY row_number() OVER (PARTITION BY human_name ORDER BY received_at DESC, seq DESC) = 1
)
SELECT *
FROM (SELECT DISTINCT human_name FROM sensors WHERE status = 'active' AND human_name IS NOT NULL)
LEFT JOIN last_message USING (human_name)
WHERE silent_hours IS NULL OR silent_hours > 72
