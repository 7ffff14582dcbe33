-- uses: trusted_links, current_devices
SELECT *, coalesce(old_version >= '2.1', false) AND coalesce(new_version < '2.1', true) AS loses_temperature
FROM (SELECT human_name, prod_name AS new_thing, lag(prod_name) OVER w AS old_thing, link_date AS replaced_at,
             date_diff('microsecond', lag(unlink_date) OVER w, link_date) / 1e6 AS downtime_seconds,
             lag(version) OVER w AS old_version, version AS new_version
      FROM trusted_links LEFT JOIN current_devices USING (prod_name)
      WINDOW w AS (PARTITION BY human_name ORDER BY link_date, prod_name))
WHERE old_thing IS NOT NULL
