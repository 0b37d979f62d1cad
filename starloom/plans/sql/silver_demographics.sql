SELECT regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cid,
       if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
       coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}
                    [upper(trim(gen, ' '))], 'n/a') AS gen,
       TIMESTAMP '2025-01-01' AS dwh_create_date
FROM erp_cust_az12
