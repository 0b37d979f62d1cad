SELECT table_name, column_name, raw_value, count(*) AS row_count, silver_value
FROM (
    SELECT 'crm_prd_info', 'prd_line', prd_line, product_line FROM decoded_product_lines
    UNION ALL SELECT 'crm_cust_info', 'cst_material_status', cst_material_status, marital_status
              FROM decoded_customer_codes
    UNION ALL SELECT 'crm_cust_info', 'cst_gender', cst_gender, gender FROM decoded_customer_codes
    UNION ALL SELECT 'erp_cust_az12', 'gen', gen, gender FROM standard_erp_genders
    UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, country FROM standard_countries
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, maintenance FROM erp_px_cat_g1v2
) AS spellings(table_name, column_name, raw_value, silver_value)
GROUP BY ALL
