SELECT dimension, missing_key, count(*) AS line_count,
       sum(coalesce(sls_sales, 0))::BIGINT AS amount, max(sls_order_dt) AS last_order_date
FROM (
    SELECT 'product' AS dimension, upper(rtrim(sls_prd_key, ' ')) AS missing_key, *
    FROM checked_sales WHERE NOT has_product
    UNION ALL
    SELECT 'customer', sls_cust_id::VARCHAR, * FROM checked_sales WHERE NOT has_customer
)
GROUP BY ALL
