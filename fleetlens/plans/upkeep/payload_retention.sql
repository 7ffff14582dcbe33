-- uses: pair_payload_bounds
SELECT * EXCLUDE (reason), if(reason = 'expired', 'archive', 'store') AS place, reason
FROM (SELECT DISTINCT seq, id, human_name, time_stamp, received_at,
             CASE WHEN received_at >= (SELECT max(received_at) FROM payloads) - INTERVAL 30 DAY THEN 'recent'
                  WHEN seq IN (SELECT first_seq FROM pair_payload_bounds) THEN 'first'
                  WHEN seq IN (SELECT last_seq FROM pair_payload_bounds) THEN 'last'
                  ELSE 'expired' END AS reason
      FROM payloads)
