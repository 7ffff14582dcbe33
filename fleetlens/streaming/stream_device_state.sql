-- uses: decoded_messages
SELECT prod_name, min(received_at) AS first_received, max(received_at) AS last_received,
       last(seq ORDER BY received_at, seq) AS last_seq,
       last(human_name ORDER BY received_at, seq) FILTER (human_name IS NOT NULL) AS human_name,
       last(operator ORDER BY received_at, seq) FILTER (operator IS NOT NULL) AS operator,
       last(battery ORDER BY received_at, seq) FILTER (isfinite(battery)) AS battery
FROM decoded_messages
WHERE prod_name IS NOT NULL
GROUP BY prod_name
