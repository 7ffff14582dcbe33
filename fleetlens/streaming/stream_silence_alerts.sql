SELECT *
FROM (SELECT id AS prod_name, received_at AS last_received, received_at + INTERVAL 72 HOUR AS alert_at,
             lead(received_at) OVER (PARTITION BY id ORDER BY received_at) AS recovered_at
      FROM (SELECT DISTINCT id, received_at FROM payloads WHERE id IS NOT NULL))
WHERE alert_at < coalesce(recovered_at, (SELECT max(received_at) FROM payloads))
