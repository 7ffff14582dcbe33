SELECT * FROM payloads p
WHERE EXISTS (SELECT 1 FROM sensors s WHERE s.human_name = p.human_name AND s.thing_active.id = p.id)
