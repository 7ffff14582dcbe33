-- uses: checked_lines
SELECT * EXCLUDE (line, reason) FROM checked_lines WHERE reason IS NULL
