SELECT * EXCLUDE (next_start) REPLACE (next_start - INTERVAL 1 DAY AS prd_end_dt)
FROM succeeded_versions
