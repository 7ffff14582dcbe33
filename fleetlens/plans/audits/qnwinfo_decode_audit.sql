-- uses: decoded_messages, current_devices
SELECT version,
       CASE WHEN qnwinfo IS NULL OR json_type(if(json_valid(qnwinfo), qnwinfo, NULL)) = 'NULL' THEN 'absent'
            WHEN reply IS NULL THEN 'wrong_shape'
            WHEN is_named THEN 'named'
            WHEN plmn_code IS NOT NULL THEN 'unknown_code'
            WHEN contains(reply, 'No Service') THEN 'no_service'
            ELSE 'unreadable' END AS outcome,
       count(*) AS messages, count(DISTINCT id) AS things, count(*) / sum(count(*)) OVER (PARTITION BY version) AS share
FROM decoded_messages LEFT JOIN current_devices USING (prod_name)
GROUP BY version, outcome
