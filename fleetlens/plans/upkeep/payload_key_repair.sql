-- uses: trusted_links, sensor_name_matches
WITH strays AS (
    SELECT seq, id, human_name, time_stamp, is_trusted
    FROM decoded_messages message
    WHERE id IS NULL OR NOT EXISTS (FROM sensors WHERE sensors.human_name = message.human_name)
), respelt AS (
    SELECT seq, suggestion
    FROM strays JOIN sensor_name_matches USING (human_name)
    SEMI JOIN link_history link ON link.human_name = suggestion AND link.prod_name = id
), covered AS (
    SELECT seq, count(*) AS candidates, min(link.human_name) AS only_sensor, min(link.prod_name) AS only_thing
    FROM strays JOIN trusted_links link
        ON time_stamp BETWEEN link_date AND unlink_date
       AND if(id IS NULL, strays.human_name = link.human_name, id = link.prod_name)
    WHERE is_trusted
    GROUP BY seq
)
SELECT seq, id, human_name,
       CASE WHEN suggestion IS NOT NULL THEN 'respelt' WHEN candidates = 1 THEN 'by_time'
            WHEN candidates > 1 THEN 'ambiguous' ELSE 'unplaced' END AS outcome,
       CASE outcome WHEN 'respelt' THEN suggestion WHEN 'by_time' THEN only_sensor END AS sensor,
       CASE outcome WHEN 'respelt' THEN id WHEN 'by_time' THEN only_thing END AS prod_name
FROM strays LEFT JOIN respelt USING (seq) LEFT JOIN covered USING (seq)
