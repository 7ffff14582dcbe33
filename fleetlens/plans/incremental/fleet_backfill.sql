-- uses: sensor_thing_pairs, decoded_messages, distinct_updates
WITH mondays AS (
    SELECT date_trunc('week', received_at)::DATE + 7 AS as_of FROM payloads
    UNION
    SELECT date_trunc('week', changed_at)::DATE + 7 FROM thing_updates
), known_links AS (
    SELECT as_of, human_name, prod_name, min(time_stamp) AS link_date, max(time_stamp) AS unlink_date,
           first(operator ORDER BY time_stamp, seq) AS link_operator
    FROM decoded_messages
    SEMI JOIN sensor_thing_pairs USING (human_name, prod_name)
    JOIN mondays ON received_at < as_of
    WHERE time_stamp IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT as_of, prod_name, count(*) AS links,
           first(human_name ORDER BY link_date DESC, human_name) AS last_link_sensor,
           max(link_date) AS last_link_date,
           first(link_operator ORDER BY link_date DESC, human_name) AS last_link_operator,
           min(link_date) AS first_link_date, max(unlink_date) AS last_unlink_date
    FROM known_links
    GROUP BY ALL
), registered AS (
    SELECT as_of, prod_name, status, version
    FROM distinct_updates JOIN mondays ON changed_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, prod_name ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * REPLACE (coalesce(links, 0) AS links) FROM registered FULL JOIN linked USING (as_of, prod_name)
