SELECT cst_id, cst_key, upper(rtrim(cst_key, ' ')) AS match_key FROM crm_cust_info
