SELECT * EXCLUDE (update_id, flag), TIMESTAMP '2025-01-01' AS dwh_create_date
FROM customer_records
WHERE flag = 1
