-- uses: device_summary
SELECT grouped_by,
       if(contains(grouped_by, 'version'), version, NULL) AS version,
       if(contains(grouped_by, 'status'), status, NULL) AS status,
       if(contains(grouped_by, 'operator'), last_link_operator, NULL) AS operator,
       count(*) AS things, count(human_name) AS assigned, count(first_link_date) AS ever_linked,
       count(*) FILTER (version >= '2.1') AS with_temperature
FROM (SELECT *, unnest(['all', 'version', 'status', 'operator', 'version,status', 'version,operator',
                        'status,operator', 'version,status,operator']) AS grouped_by
      FROM device_summary)
GROUP BY 1, 2, 3, 4
