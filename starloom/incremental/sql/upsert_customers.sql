SELECT * EXCLUDE (flag),
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN cst_id IN (SELECT cst_id FROM silver_customers) THEN 'updated'
            ELSE 'inserted' END AS action
FROM customer_records
QUALIFY row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, update_id DESC NULLS LAST, flag) = 1
