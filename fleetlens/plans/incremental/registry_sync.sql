-- uses: sensor_thing_pairs, exported_pairs, unanswered_sensors
WITH sides (kind, human_name, prod_name, is_new) AS (
    SELECT 'active', human_name, thing_active.id, false FROM sensors
    UNION SELECT 'history', human_name, prod_name, false FROM sensor_thing_pairs
    UNION SELECT 'active', human_name, prod_name, true FROM scan_sensors
    UNION SELECT 'history', human_name, prod_name, true FROM exported_pairs
), merged AS (
    SELECT kind, human_name, prod_name,
           CASE WHEN bool_and(is_new) THEN 'added'
                WHEN bool_or(is_new) THEN 'confirmed'
                WHEN kind = 'history' AND human_name IN (FROM unanswered_sensors) THEN 'unverified'
                ELSE 'removed' END AS action,
           (SELECT max(fetched_at) FROM registry_responses) AS read_at
    FROM sides
    WHERE human_name IS NOT NULL AND prod_name IS NOT NULL
    GROUP BY kind, human_name, prod_name
)
SELECT * EXCLUDE (read_at),
       if(action = 'added', read_at, NULL) AS added_at, if(action = 'removed', read_at, NULL) AS removed_at
FROM merged
