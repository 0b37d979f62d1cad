SELECT *, (sls_ship_dt - sls_due_dt)::INTEGER AS days_late
FROM clean_sales
WHERE sls_ship_dt > sls_due_dt
