SELECT DISTINCT dense_rank() OVER (ORDER BY cst_id) AS customer_key, cst_id AS customer_id
FROM crm_cust_info
WHERE cst_id IS NOT NULL
