-- uses: decoded_messages, sensor_thing_pairs
SELECT human_name, prod_name,
       CASE WHEN NOT EXISTS (SELECT 1 FROM sensors s WHERE s.human_name = m.human_name) THEN 'unknown_sensor'
            WHEN NOT EXISTS (SELECT 1 FROM things t WHERE t.id = m.prod_name) THEN 'unknown_thing'
            ELSE 'not_in_history' END AS cause,
       count(*) AS messages, min(received_at) AS first_received, max(received_at) AS last_received
FROM decoded_messages m ANTI JOIN sensor_thing_pairs USING (human_name, prod_name)
WHERE human_name IS NOT NULL AND prod_name IS NOT NULL
GROUP BY human_name, prod_name
