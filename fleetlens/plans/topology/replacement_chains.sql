-- uses: trusted_links
WITH RECURSIVE ordered AS (
    SELECT human_name, prod_name, link_date,
           lag(prod_name) OVER (PARTITION BY human_name ORDER BY link_date, prod_name) AS displaced_thing,
           lag(human_name) OVER (PARTITION BY prod_name ORDER BY link_date, human_name) AS former_sensor
    FROM trusted_links
), follows AS (
    SELECT a.human_name AS from_sensor, a.prod_name AS from_thing, b.human_name, b.prod_name
    FROM ordered a JOIN ordered b ON b.prod_name = a.displaced_thing AND b.former_sensor = a.human_name
    WHERE b.link_date > a.link_date
), chains AS (
    SELECT human_name, prod_name, human_name AS head_sensor, prod_name AS head_thing, 0 AS step
    FROM ordered ANTI JOIN follows USING (human_name, prod_name)
    UNION ALL
    SELECT f.human_name, f.prod_name, head_sensor, head_thing, step + 1
    FROM chains c JOIN follows f ON from_sensor = c.human_name AND from_thing = c.prod_name
)
SELECT *, (count(*) OVER (PARTITION BY head_sensor, head_thing))::INT AS chain_length FROM chains
