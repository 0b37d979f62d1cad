SELECT cst_id, cst_firstname FROM crm_cust_info WHERE regexp_matches(cst_firstname, '^ +[^ ]')
