-- uses: trusted_links
WITH sides AS (
    SELECT 'thing' AS kind, prod_name AS shared, human_name AS side, link_date, unlink_date FROM trusted_links
    UNION ALL
    SELECT 'sensor', human_name, prod_name, link_date, unlink_date FROM trusted_links
)
SELECT kind, shared, a.side AS side_a, b.side AS side_b,
       greatest(a.link_date, b.link_date) AS overlap_start, least(a.unlink_date, b.unlink_date) AS overlap_end
FROM sides a JOIN sides b USING (kind, shared)
WHERE a.side < b.side AND overlap_start <= overlap_end
