-- uses: distinct_updates, decoded_messages
SELECT update_id, u.prod_name, changed_at, seq, received_at AS confirmed_at, human_name, operator
FROM distinct_updates u
LEFT JOIN decoded_messages m
    ON m.prod_name = u.prod_name AND received_at BETWEEN changed_at AND changed_at + INTERVAL 24 HOUR
WHERE status = 'In service'
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at, seq) = 1
