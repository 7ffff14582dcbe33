-- uses: merged_payloads
SELECT received_at::DATE AS day, count(*) FILTER (NOT is_new) AS stored, count(*) FILTER (is_new) AS inserted,
       count(*) AS messages, count(DISTINCT id) AS things, min(seq) AS first_seq, max(seq) AS last_seq
FROM merged_payloads
GROUP BY day
