SELECT human_name, thing_active.id AS prod_name FROM sensors WHERE status = 'active'
