SELECT prd_id, prd_start_dt, prd_start_dt - INTERVAL 24 HOUR AS predecessor_end_dt FROM crm_prd_info
