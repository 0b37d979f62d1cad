SELECT * FROM crm_sales_details
WHERE least(sls_sales, sls_quantity, sls_price) <= 0
   OR sls_quantity::BIGINT * sls_price <> sls_sales
