SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY ALL
