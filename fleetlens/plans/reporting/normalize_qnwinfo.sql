-- uses: decoded_messages
SELECT seq, qnwinfo, reply FROM decoded_messages
