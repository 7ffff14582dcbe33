-- uses: decoded_messages
SELECT seq, prod_name, time_stamp AS switched_at, lag(plmn_code) OVER w AS from_code, plmn_code AS to_code,
       lag(operator) OVER w AS from_operator, operator AS to_operator, from_code[:3] <> to_code[:3] AS cross_border
FROM decoded_messages
WHERE prod_name IS NOT NULL AND time_stamp IS NOT NULL AND plmn_code IS NOT NULL
WINDOW w AS (PARTITION BY prod_name ORDER BY time_stamp, seq)
QUALIFY from_code <> to_code
