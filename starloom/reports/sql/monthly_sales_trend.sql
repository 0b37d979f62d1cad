WITH months AS (
    SELECT order_month, count(DISTINCT sales_order_number) AS orders,
           count(DISTINCT customer_key) AS customers, sum(sale_amt)::BIGINT AS revenue
    FROM labelled_star WHERE order_date IS NOT NULL GROUP BY order_month
)
SELECT m.*,
       (SELECT sum(e.revenue) FROM months AS e
        WHERE year(e.order_month) = year(m.order_month) AND e.order_month <= m.order_month)::BIGINT
           AS year_to_date,
       b.revenue AS revenue_year_before,
       if(b.revenue > 0, (m.revenue - b.revenue) / b.revenue, NULL) AS growth
FROM months AS m LEFT JOIN months AS b ON b.order_month = m.order_month - INTERVAL 1 YEAR
