-- uses: link_history
SELECT prod_name, min(link_date) AS first_link_date FROM link_history GROUP BY prod_name
