SELECT * EXCLUDE (flag), count(*) OVER (PARTITION BY cst_id) AS updates_seen
FROM customer_records
WHERE update_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, update_id DESC) = 1
