-- uses: scan_sensors, scan_active_sensors
WITH listed AS (
    SELECT human_name, count(*) FILTER (status = 'active') > 0 AS is_active, min(status) AS listed_status
    FROM scan_sensors
    GROUP BY human_name
)
SELECT human_name,
       CASE WHEN is_active AND in_feed IS NULL THEN 'missing_from_feed'
            WHEN in_feed AND is_active IS NULL THEN 'not_listed'
            WHEN in_feed AND NOT is_active THEN 'not_active' END AS finding,
       listed_status
FROM listed FULL JOIN (SELECT DISTINCT human_name, true AS in_feed FROM scan_active_sensors) USING (human_name)
WHERE human_name IS NOT NULL AND finding IS NOT NULL
