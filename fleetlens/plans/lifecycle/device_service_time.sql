-- uses: trusted_links
WITH starts AS (
    SELECT DISTINCT prod_name, link_date AS start
    FROM trusted_links a
    WHERE NOT EXISTS (SELECT 1 FROM trusted_links b
                      WHERE b.prod_name = a.prod_name AND b.link_date < a.link_date AND b.unlink_date >= a.link_date)
), periods AS (
    SELECT l.prod_name, start, max(unlink_date) AS stop, count(*) AS links
    FROM trusted_links l ASOF JOIN starts s ON l.prod_name = s.prod_name AND l.link_date >= s.start
    GROUP BY l.prod_name, start
)
SELECT prod_name, sum(links)::BIGINT AS sensors, count(*) AS periods,
       sum(date_diff('microsecond', start, stop)) / 1e6 AS service_seconds,
       (date_diff('microsecond', min(start), max(stop)) - sum(date_diff('microsecond', start, stop))) / 1e6
           AS idle_seconds
FROM periods
GROUP BY prod_name
