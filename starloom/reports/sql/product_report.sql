SELECT product_key, product_number, orders, customers, quantity, revenue,
       revenue - cost * quantity AS margin, if(quantity > 0, revenue / quantity, NULL) AS avg_price,
       last_order_date
FROM (
    SELECT p.product_key, p.product_number, p.cost, count(DISTINCT sales_order_number) AS orders,
           count(DISTINCT customer_key) AS customers,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(sale_amt), 0)::BIGINT AS revenue, max(order_date) AS last_order_date
    FROM dim_product AS p LEFT JOIN labelled_star USING (product_key)
    GROUP BY ALL
)
