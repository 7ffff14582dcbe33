-- uses: decoded_lines
SELECT seq, id, human_name, time_stamp, qnwinfo, operator, received_at, hauteur, temperature, image, battery
FROM decoded_lines
