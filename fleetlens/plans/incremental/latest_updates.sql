-- uses: distinct_updates
SELECT * FROM distinct_updates
QUALIFY row_number() OVER (PARTITION BY prod_name ORDER BY changed_at DESC, update_id DESC) = 1
