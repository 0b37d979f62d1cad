-- reads sales_and_sendings as crm_sales_details
SELECT COLUMNS('^sls_'), update_id FROM clean_sales WHERE stays
