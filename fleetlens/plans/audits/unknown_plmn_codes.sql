-- uses: decoded_messages
WITH coded AS (
    SELECT coalesce(plmn_code, regexp_extract(reply, '\+QNWINFO:[[:space:]]*"[^"]*","([0-9]{6})",', 1)) AS plmn_code,
           id, received_at
    FROM decoded_messages
    WHERE NOT is_named
)
SELECT plmn_code, count(*) AS messages, count(DISTINCT id) AS things,
       min(received_at) AS first_received, max(received_at) AS last_received,
       plmn_code[:3] IN ('208', '214', '219', '222', '234', '262', '505', '604', '617') AS known_country
FROM coded
WHERE plmn_code <> ''
GROUP BY plmn_code
