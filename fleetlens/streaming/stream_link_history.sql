-- uses: link_history
SELECT DISTINCT * FROM link_history
