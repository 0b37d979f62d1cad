SELECT * FROM erp_loc_a101 WHERE regexp_full_match(upper(cntry), ' *(DE|US|USA) *')
