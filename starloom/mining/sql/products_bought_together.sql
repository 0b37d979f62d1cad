WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders
    FROM (SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS basket,
                          upper(rtrim(sls_prd_key, ' ')) AS product
          FROM crm_sales_details WHERE basket IS NOT NULL AND product IS NOT NULL)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT basket) FROM contents) / (a.orders * b.orders) AS lift
FROM contents AS a JOIN contents AS b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 3
