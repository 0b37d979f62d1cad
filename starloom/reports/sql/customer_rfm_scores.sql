SELECT * EXCLUDE (buyers),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // buyers)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // buyers)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // buyers)::INTEGER AS m_score
FROM (
    SELECT customer_id, (DATE '2025-01-01' - max(sls_order_dt))::INTEGER AS recency_days,
           count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS orders,
           sum(coalesce(sls_sales, 0))::BIGINT AS revenue, count(*) OVER () AS buyers
    FROM known_buyer_sales GROUP BY customer_id
)
