SELECT cid, gen,
       coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}
                    [upper(trim(gen, ' '))], 'n/a') AS gender
FROM erp_cust_az12
