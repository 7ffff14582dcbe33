-- uses: distinct_updates
WITH flagged AS (
    SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
              OR version IS DISTINCT FROM lag(version) OVER w AS starts_period
    FROM distinct_updates
    WINDOW w AS (PARTITION BY prod_name ORDER BY changed_at, update_id)
), numbered AS (
    SELECT *, (sum(starts_period::INT) OVER (PARTITION BY prod_name ORDER BY changed_at, update_id))::INT AS period
    FROM flagged
)
SELECT prod_name, period, status, version, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY prod_name ORDER BY period) AS valid_to, count(*) AS updates
FROM numbered
GROUP BY prod_name, period, status, version
