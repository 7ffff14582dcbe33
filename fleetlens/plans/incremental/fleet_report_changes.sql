-- uses: fleet_report, fleet_report_from_exports
WITH report_rows AS (
    SELECT prod_name, side,
           [to_json([value])::VARCHAR FOR value IN [
               serial_number, production_date, updated_at, latitude, longitude, version, hauteur, temperature, image,
               human_name, last_link_date::VARCHAR, last_link_operator, first_link_date::VARCHAR,
               last_unlink_date::VARCHAR]] AS cells
    FROM (SELECT *, 'before' AS side FROM fleet_report UNION SELECT *, 'after' FROM fleet_report_from_exports)
    WHERE prod_name IS NOT NULL
), sets AS (
    SELECT prod_name,
           coalesce(list(cells ORDER BY cells) FILTER (side = 'before'), []) AS old,
           coalesce(list(cells ORDER BY cells) FILTER (side = 'after'), []) AS new,
           ['serial_number', 'production_date', 'updated_at', 'latitude', 'longitude', 'version', 'hauteur',
            'temperature', 'image', 'human_name', 'last_link_date', 'last_link_operator', 'first_link_date',
            'last_unlink_date'] AS names
    FROM report_rows
    GROUP BY prod_name
)
SELECT prod_name,
       CASE WHEN len(old) = 0 THEN 'added' WHEN len(new) = 0 THEN 'removed' ELSE 'changed' END AS change,
       len(old) AS rows_before, len(new) AS rows_after,
       if(change = 'changed',
          coalesce(array_to_string([names[i] FOR i IN range(1, 15)
                                    IF list_sort(list_distinct([cells[i] FOR cells IN old]))
                                       <> list_sort(list_distinct([cells[i] FOR cells IN new]))], ','), ''),
          NULL) AS changed_columns
FROM sets
WHERE old <> new
