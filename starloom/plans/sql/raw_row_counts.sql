SELECT 1 AS step, 'crm_cust_info' AS table_name, count(*) AS raw_rows FROM crm_cust_info
UNION ALL SELECT 2, 'crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 3, 'crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 4, 'erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 5, 'erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 6, 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
