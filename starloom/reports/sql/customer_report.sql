SELECT c.customer_key, c.customer_id, count(DISTINCT sales_order_number) AS orders,
       count(DISTINCT product_key) AS products, coalesce(sum(sale_amt), 0)::BIGINT AS revenue,
       revenue / nullif(orders, 0) AS avg_order_value, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, max(nullif(gap, 0))::INTEGER AS longest_gap_days
FROM dim_customers AS c
LEFT JOIN (
    SELECT *,
           order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
    FROM labelled_star
) USING (customer_key)
GROUP BY c.customer_key, c.customer_id
