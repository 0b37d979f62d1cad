SELECT cid, cntry,
       coalesce(MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}
                    [upper(trim(cntry, ' '))], nullif(trim(cntry, ' '), ''), 'n/a') AS country
FROM erp_loc_a101
