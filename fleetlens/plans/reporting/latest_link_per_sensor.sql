-- uses: link_history
SELECT *, count(DISTINCT prod_name) OVER (PARTITION BY human_name) AS things
FROM link_history
QUALIFY row_number() OVER (PARTITION BY human_name ORDER BY link_date DESC NULLS LAST, prod_name) = 1
