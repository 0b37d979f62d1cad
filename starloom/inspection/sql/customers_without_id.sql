SELECT * FROM crm_cust_info WHERE cst_id IS NULL AND cst_key IS NOT NULL
