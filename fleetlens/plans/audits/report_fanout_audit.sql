-- uses: fleet_report
SELECT prod_name,
       (SELECT count(*) FROM things WHERE id IS NOT DISTINCT FROM r.prod_name) AS records,
       (SELECT count(*) FROM sensors WHERE thing_active.id IS NOT DISTINCT FROM r.prod_name) AS active_sensors,
       (SELECT count(*) FROM latest_link_per_sensor l WHERE l.prod_name = r.prod_name) AS latest_links,
       count(*) AS report_rows
FROM fleet_report r
GROUP BY prod_name
HAVING count(*) > 1
