-- uses: trusted_links
SELECT prod_name, min(link_date)::DATE AS first_day, max(unlink_date)::DATE AS last_day
FROM trusted_links
GROUP BY prod_name
