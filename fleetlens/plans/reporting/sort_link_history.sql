-- uses: link_history
SELECT * FROM link_history ORDER BY human_name, prod_name
