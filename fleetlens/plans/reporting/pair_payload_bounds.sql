-- uses: decoded_messages
SELECT human_name, prod_name,
       first(seq ORDER BY time_stamp, seq) AS first_seq,
       min(time_stamp) AS first_time,
       first(operator ORDER BY time_stamp, seq) AS first_operator,
       last(seq ORDER BY time_stamp, seq) AS last_seq,
       max(time_stamp) AS last_time,
       last(operator ORDER BY time_stamp, seq) AS last_operator,
       count(*) AS messages
FROM decoded_messages
WHERE human_name IS NOT NULL AND prod_name IS NOT NULL AND time_stamp IS NOT NULL
GROUP BY human_name, prod_name
