SELECT sls_ord_num, sls_prd_key, if(sls_due_dt <> 0, sls_due_dt, NULL) AS sls_due_dt
FROM crm_sales_details
