SELECT prd_id, prd_key, prd_nm, prd_start_dt, prd_end_dt,
       next_start - INTERVAL 1 DAY AS proposed_end_dt,
       proposed_end_dt IS DISTINCT FROM prd_end_dt AS differs
FROM succeeded_versions
