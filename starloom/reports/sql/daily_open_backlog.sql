SELECT backlog_date, count(*) AS open_lines, sum(coalesce(sls_sales, 0))::BIGINT AS open_amount,
       count(*) FILTER (sls_due_dt < backlog_date) AS overdue_lines
FROM (SELECT sls_sales, sls_due_dt,
             unnest(range(sls_order_dt, sls_ship_dt, INTERVAL 1 DAY))::DATE AS backlog_date
      FROM clean_sales WHERE sls_order_dt < sls_ship_dt)
GROUP BY backlog_date
