SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price,
       sls_quantity::BIGINT * sls_price AS extended_price
FROM crm_sales_details
