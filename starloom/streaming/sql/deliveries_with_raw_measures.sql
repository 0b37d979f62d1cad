SELECT *, [sls_sales, sls_price] AS raw_measures FROM crm_sales_updates
