-- uses: decoded_messages
SELECT seq, plmn_code FROM decoded_messages
