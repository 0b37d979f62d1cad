-- reads updated_raw_products as crm_prd_info
SELECT * EXCLUDE (dwh_create_date) FROM silver_products
