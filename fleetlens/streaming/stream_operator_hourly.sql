-- uses: decoded_messages
SELECT date_trunc('hour', time_stamp) AS hour_start, operator, count(*) AS messages, count(DISTINCT id) AS things
FROM decoded_messages
WHERE time_stamp BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 1 HOUR
GROUP BY ALL
