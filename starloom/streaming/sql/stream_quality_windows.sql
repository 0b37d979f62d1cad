-- reads deliveries_with_raw_measures as crm_sales_details
SELECT received_at::DATE + to_hours(6 * (hour(received_at) // 6 - back)) AS window_start,
       count(*) AS deliveries,
       count(*) FILTER (list_count([sls_order_dt, sls_ship_dt, sls_due_dt]) < 3) AS bad_dates,
       count(*) FILTER ([sls_sales, sls_price] IS DISTINCT FROM raw_measures) AS repaired,
       count(*) FILTER (received_at::DATE - sls_order_dt > 7) AS late_lines
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM clean_sales)
GROUP BY window_start
