-- uses: decoded_messages
WITH per_thing AS (
    SELECT date_trunc('month', received_at)::DATE AS month, prod_name, operator, count(*) AS messages
    FROM decoded_messages
    WHERE prod_name IS NOT NULL AND operator IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month, prod_name ORDER BY messages DESC, operator) AS place,
           count(DISTINCT prod_name) OVER (PARTITION BY month) AS month_things
    FROM per_thing
)
SELECT month, operator, sum(messages)::BIGINT AS messages, count(*) AS things,
       count(*) FILTER (place = 1) AS main_things, main_things / month_things AS thing_share
FROM ranked
GROUP BY month, operator, month_things
