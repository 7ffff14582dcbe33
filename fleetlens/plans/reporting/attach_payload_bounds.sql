-- uses: link_history
SELECT human_name, prod_name, link_date, unlink_date FROM link_history
