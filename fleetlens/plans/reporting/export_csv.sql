-- uses: payload_operator
SELECT seq,
       array_to_string([if(regexp_matches(field, '[;"\r\n]'), '"' || replace(field, '"', '""') || '"',
                           coalesce(field, ''))
                        FOR field IN [seq::VARCHAR, id, reply, plmn_code, operator]], ';') AS record
FROM payload_operator
