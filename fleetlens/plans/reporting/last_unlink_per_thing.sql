-- uses: link_history
SELECT prod_name, max(unlink_date) AS last_unlink_date FROM link_history GROUP BY prod_name
