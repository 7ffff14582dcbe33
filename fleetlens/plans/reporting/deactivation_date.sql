SELECT id AS prod_name, status, updated_at, if(status = 'Out of order', updated_at, NULL) AS deactivation_date
FROM things
