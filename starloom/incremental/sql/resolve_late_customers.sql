SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, customer_key,
       (first_received_at::DATE - sls_order_dt)::INTEGER AS days_waited
FROM clean_sales JOIN stable_customer_keys ON customer_id = sls_cust_id
WHERE first_received_at IS NOT NULL
