SELECT prd_id, prd_line,
       coalesce(MAP {'M': 'Mountian', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}
                    [upper(trim(prd_line, ' '))], 'n/a') AS product_line
FROM crm_prd_info
