-- uses: current_devices, link_history
WITH linked AS (
    SELECT prod_name, count(*) AS sensors_served,
           first(human_name ORDER BY link_date DESC, human_name) FILTER (link_date IS NOT NULL) AS last_link_sensor,
           max(link_date) AS last_link_date,
           first(link_operator ORDER BY link_date DESC NULLS LAST, human_name) AS last_link_operator,
           min(link_date) AS first_link_date,
           max(unlink_date) AS last_unlink_date
    FROM (SELECT DISTINCT * FROM link_history)
    GROUP BY prod_name
)
SELECT prod_name, serial_number, version, status,
       (SELECT min(human_name) FROM sensors WHERE thing_active.id = d.prod_name) AS human_name,
       coalesce(sensors_served, 0) AS sensors_served,
       last_link_sensor, last_link_date, last_link_operator, first_link_date, last_unlink_date,
       if(status = 'Out of order', updated_at, NULL) AS deactivation_date
FROM current_devices d LEFT JOIN linked USING (prod_name)
