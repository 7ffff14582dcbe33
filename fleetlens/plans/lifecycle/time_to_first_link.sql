-- uses: device_lives, current_devices
SELECT production_month, version, things, linked, waits[ceil(linked / 2)::INT] AS median_days,
       waits[ceil(9 * linked / 10)::INT] AS p90_days, waits[linked] AS max_days
FROM (SELECT date_trunc('month', production_day)::DATE AS production_month, version, count(*) AS things,
             count(first_day) AS linked,
             list_sort(list((first_day - production_day)::INT), 'ASC', 'NULLS LAST') AS waits
      FROM current_devices LEFT JOIN device_lives USING (prod_name)
      WHERE production_day IS NOT NULL
      GROUP BY production_month, version)
