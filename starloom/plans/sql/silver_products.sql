SELECT prd_id, translate(prd_key[:5], '-', '_') AS cat_id, prd_key[7:] AS prd_key, prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       coalesce(MAP {'M': 'Mountian', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}
                    [upper(trim(prd_line, ' '))], 'n/a') AS prd_line,
       prd_start_dt::DATE AS prd_start_dt, next_start::DATE - 1 AS prd_end_dt,
       COLUMNS(lambda c: c IN ('update_id', 'dwh_create_date'))
FROM (SELECT *, TIMESTAMP '2025-01-01' AS dwh_create_date FROM succeeded_versions)
