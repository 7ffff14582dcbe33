WITH last_message AS (
    SELECT human_name, id AS reporting_thing, received_at AS last_received
    FROM payloads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY human_name ORDER BY received_at DESC, seq DESC) = 1
)
SELECT DISTINCT human_name, thing_active.id AS registered_thing, reporting_thing, last_received
FROM sensors JOIN last_message USING (human_name)
WHERE thing_active.id IS DISTINCT FROM reporting_thing
