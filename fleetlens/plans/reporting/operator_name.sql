-- uses: decoded_messages
SELECT DISTINCT plmn_code, operator FROM decoded_messages WHERE plmn_code IS NOT NULL
