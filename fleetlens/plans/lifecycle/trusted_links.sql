-- uses: link_history
WITH trusted AS (
    SELECT human_name, prod_name, min(time_stamp) AS link_date,
           first(operator ORDER BY time_stamp, seq) FILTER (operator IS NOT NULL) AS link_operator,
           max(time_stamp) AS unlink_date
    FROM decoded_messages
    WHERE is_trusted
    GROUP BY human_name, prod_name
)
SELECT DISTINCT t.*, t.link_date <> h.link_date OR t.unlink_date <> h.unlink_date
                     OR t.link_operator IS DISTINCT FROM h.link_operator AS corrected
FROM trusted t JOIN link_history h USING (human_name, prod_name)
