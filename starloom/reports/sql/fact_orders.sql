WITH lines AS (
    SELECT *, upper(rtrim(sls_ord_num, ' ')) AS order_number,
           count(sls_cust_id) OVER (PARTITION BY upper(rtrim(sls_ord_num, ' ')), sls_cust_id)
               AS votes
    FROM clean_sales WHERE sls_ord_num IS NOT NULL
)
SELECT order_number, first(sls_cust_id ORDER BY votes DESC, sls_cust_id) AS customer_id,
       min(sls_order_dt) AS order_date, max(sls_ship_dt) AS shipping_date, count(*) AS line_count,
       count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS products,
       sum(coalesce(sls_quantity, 0))::BIGINT AS quantity,
       sum(coalesce(sls_sales, 0))::BIGINT AS amount,
       count(DISTINCT sls_cust_id) <= 1 AND count(DISTINCT sls_order_dt) <= 1 AS consistent
FROM lines
GROUP BY order_number
