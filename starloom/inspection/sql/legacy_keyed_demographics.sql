SELECT * FROM erp_cust_az12 WHERE upper(cid[:3]) = 'NAS'
