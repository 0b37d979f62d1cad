-- reads sales_with_raw_measures as crm_sales_details
SELECT sls_ord_num, sls_prd_key, raw_sales AS sls_sales, sls_quantity, raw_price AS sls_price,
       clean.sls_price AS repaired_price
FROM clean_sales AS clean
