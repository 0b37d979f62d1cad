SELECT cst_id
FROM (SELECT cst_id, max(cst_create_date) AS written FROM crm_cust_info GROUP BY cst_id)
LEFT JOIN (SELECT sls_cust_id, max(sls_order_dt) AS ordered FROM clean_sales GROUP BY sls_cust_id)
       ON sls_cust_id = cst_id
WHERE cst_id IS NOT NULL AND greatest(written, ordered) < DATE '2022-01-01'
