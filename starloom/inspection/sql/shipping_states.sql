SELECT sls_ord_num, sls_prd_key,
       CASE WHEN sls_ship_dt IS NULL THEN 'not shipped'
            WHEN sls_ship_dt < sls_order_dt THEN 'shipped before order'
            WHEN sls_ship_dt > sls_due_dt THEN 'late'
            WHEN sls_ship_dt <= sls_due_dt THEN 'in time' ELSE 'unknown' END AS shipping_state
FROM clean_sales
