SELECT * FROM crm_prd_info WHERE prd_start_dt > prd_end_dt
