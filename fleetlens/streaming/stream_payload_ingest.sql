-- uses: decoded_lines
SELECT seq, id, human_name, time_stamp, received_at, plmn_code, operator FROM decoded_lines
