SELECT sale.update_id AS sale_update_id, record.update_id AS customer_update_id,
       sls_cust_id AS customer_id,
       (record.received_at::DATE - sale.received_at::DATE)::INTEGER AS days_apart
FROM distinct_sales_updates AS sale
ANTI JOIN crm_cust_info AS loaded ON loaded.cst_id = sls_cust_id
LEFT JOIN (SELECT DISTINCT * FROM crm_cust_updates) AS record
       ON record.cst_id = sls_cust_id
      AND abs(epoch_us(record.received_at) - epoch_us(sale.received_at)) <= 168 * 3600000000
WHERE sls_cust_id IS NOT NULL
