-- uses: trusted_links, reporting_gaps, operator_switches, thing_status_history
WITH events (human_name, prod_name, event, event_time, detail, turn, number) AS (
    SELECT human_name, prod_name, 'linked', link_date, link_operator, 1, 0 FROM trusted_links
    UNION ALL
    SELECT human_name, prod_name, 'resumed', gap_end, NULL, 2, 0 FROM reporting_gaps
    UNION ALL
    SELECT human_name, prod_name, 'network', switched_at, to_operator, 3, seq
    FROM operator_switches JOIN decoded_messages USING (seq, prod_name)
    WHERE is_trusted
    UNION ALL
    SELECT human_name, prod_name, 'status', valid_from, status, 4, period
    FROM trusted_links JOIN thing_status_history USING (prod_name)
    WHERE valid_from BETWEEN link_date AND unlink_date
    UNION ALL
    SELECT human_name, prod_name, 'silent', gap_start, NULL, 5, 0 FROM reporting_gaps
    UNION ALL
    SELECT human_name, prod_name, 'last_seen', unlink_date, NULL, 6, 0 FROM trusted_links
)
SELECT human_name, prod_name,
       row_number() OVER (PARTITION BY human_name, prod_name ORDER BY event_time, turn, number) AS position,
       event, event_time, detail
FROM events SEMI JOIN trusted_links USING (human_name, prod_name)
