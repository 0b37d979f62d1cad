SELECT * FROM crm_cust_info
