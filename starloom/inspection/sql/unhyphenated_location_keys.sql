SELECT cid, translate(cid, '-', '') AS customer_number FROM erp_loc_a101
