-- uses: device_lives, current_devices
SELECT day, version, count(DISTINCT prod_name) AS things, count(DISTINCT human_name) AS sensors,
       count(DISTINCT prod_name) FILTER (day = first_day) AS first_installed,
       count(DISTINCT prod_name) FILTER (day = last_day) AS last_seen
FROM (SELECT *, unnest(generate_series(link_date::DATE, unlink_date::DATE, INTERVAL 1 DAY))::DATE AS day
      FROM trusted_links)
JOIN device_lives USING (prod_name)
LEFT JOIN current_devices USING (prod_name)
GROUP BY day, version
