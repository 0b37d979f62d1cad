WITH days AS (
    SELECT order_date, count(sls_order_dt) AS line_count
    FROM (SELECT unnest(generate_series(min(sls_order_dt), max(sls_order_dt), INTERVAL 1 DAY))::DATE
                     AS order_date FROM clean_sales)
    LEFT JOIN clean_sales ON sls_order_dt = order_date
    GROUP BY order_date
)
SELECT order_date, line_count, if(len(earlier) = 28, list_sort(earlier)[14], NULL) AS usual_lines,
       CASE WHEN line_count > 2 * usual_lines THEN 'high'
            WHEN line_count < usual_lines / 2 THEN 'low' ELSE 'none' END AS alert
FROM (SELECT *, list(line_count) OVER (ORDER BY order_date
                                       ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier
      FROM days)
