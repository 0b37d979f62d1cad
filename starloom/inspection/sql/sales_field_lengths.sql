SELECT length(rtrim(sls_prd_key, ' '))::INTEGER AS key_length,
       length(sls_order_dt::VARCHAR)::INTEGER AS date_length, count(*) AS line_count
FROM crm_sales_details
GROUP BY ALL
