SELECT * FROM ranked_customer_records QUALIFY count(*) OVER (PARTITION BY cst_id) > 1
