-- reads distinct_sales_updates as crm_sales_details
SELECT * FROM clean_sales
