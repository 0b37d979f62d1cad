SELECT cid, regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS customer_number FROM erp_cust_az12
