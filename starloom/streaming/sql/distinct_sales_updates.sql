SELECT DISTINCT * FROM crm_sales_updates
