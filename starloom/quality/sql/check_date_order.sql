SELECT * FROM clean_sales WHERE least(sls_ship_dt, sls_due_dt) < sls_order_dt
