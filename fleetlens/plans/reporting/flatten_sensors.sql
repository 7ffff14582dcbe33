SELECT thing_active.id AS prod_name, human_name FROM sensors
