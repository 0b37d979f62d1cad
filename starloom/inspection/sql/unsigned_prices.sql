SELECT sls_ord_num, sls_prd_key, sls_price, abs(sls_price::BIGINT) AS unsigned_price
FROM crm_sales_details
