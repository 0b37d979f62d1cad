-- reads customer_extract_rows as crm_cust_info
-- reads product_extract_rows as crm_prd_info
-- reads bronze_sales_from_files as crm_sales_details
-- reads demographic_extract_rows as erp_cust_az12
-- reads location_extract_rows as erp_loc_a101
-- reads category_extract_rows as erp_px_cat_g1v2
SELECT sales_order_number, product_key, customer_key, order_date, shipping_date, due_date,
       sale_amt, quantity, price, customer_number, last_name, country, gender, birthdate,
       product_name, category_name, cost
FROM star
