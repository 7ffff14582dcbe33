SELECT human_name, id AS prod_name, time_stamp, seq, qnwinfo
FROM payloads
WHERE human_name IS NOT NULL AND id IS NOT NULL AND time_stamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY human_name, id ORDER BY time_stamp, seq) = 1
