-- uses: link_history, decoded_lines
WITH refreshed AS (
    SELECT human_name, prod_name, min(time_stamp) AS link_date,
           first(operator ORDER BY time_stamp, seq, batch) AS link_operator, max(time_stamp) AS unlink_date
    FROM (SELECT *, 0 AS batch FROM decoded_messages UNION ALL BY NAME SELECT *, 1 AS batch FROM decoded_lines)
    WHERE time_stamp IS NOT NULL
    GROUP BY human_name, prod_name
)
SELECT DISTINCT human_name, prod_name, r.link_date, r.link_operator, r.unlink_date,
       CASE WHEN h.link_date IS NULL AND r.link_date IS NOT NULL THEN 'opened'
            WHEN h.link_date <> r.link_date OR h.unlink_date <> r.unlink_date
                 OR h.link_operator IS DISTINCT FROM r.link_operator THEN 'changed'
            ELSE 'same' END AS change
FROM link_history h LEFT JOIN refreshed r USING (human_name, prod_name)
