-- uses: distinct_updates
SELECT seq, id, time_stamp, update_id, status, version
FROM (SELECT DISTINCT seq, id, time_stamp FROM payloads)
ASOF LEFT JOIN (SELECT * FROM distinct_updates
                QUALIFY update_id = max(update_id) OVER (PARTITION BY prod_name, changed_at))
    ON prod_name = id AND time_stamp >= changed_at
