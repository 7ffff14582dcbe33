-- uses: scan_things, exported_pairs, unanswered_sensors
WITH published_pairs AS (
    ${sensor_thing_pairs}
), checks (check_name, examined, failing, percent) AS (
    SELECT 'unanswered_sensors', count(DISTINCT human_name), (SELECT count(*) FROM unanswered_sensors), 0
    FROM scan_sensors
    UNION ALL
    SELECT 'lost_devices', count(DISTINCT id),
           (SELECT count(id) FROM (SELECT id FROM things EXCEPT SELECT prod_name FROM scan_things)), 2
    FROM things
    UNION ALL
    SELECT 'lost_links', count(DISTINCT (human_name, prod_name)),
           (SELECT count(*) FROM (FROM published_pairs EXCEPT FROM exported_pairs)), 2
    FROM published_pairs
), judged AS (
    SELECT * EXCLUDE (percent), 100 * failing <= percent * examined AS passed, bool_and(passed) OVER () AS released
    FROM checks
)
SELECT *,
       if(released, (SELECT count(*) FROM (${fleet_report_from_exports})),
          (SELECT count(*) FROM (${fleet_report}))) AS report_rows,
       if(released, (SELECT count(*) FROM exported_pairs), (SELECT count(*) FROM published_pairs)) AS link_rows
FROM judged
