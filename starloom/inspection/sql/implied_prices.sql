SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price,
       trunc(sls_sales::DOUBLE / nullif(sls_quantity, 0))::BIGINT AS implied_price
FROM crm_sales_details
