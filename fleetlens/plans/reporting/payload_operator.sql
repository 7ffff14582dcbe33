-- uses: decoded_messages
SELECT seq, id, reply, plmn_code, operator FROM decoded_messages
