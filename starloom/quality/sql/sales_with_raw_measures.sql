SELECT *, sls_sales AS raw_sales, sls_price AS raw_price FROM crm_sales_details
