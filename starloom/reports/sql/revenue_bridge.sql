WITH sold AS (
    SELECT category_name, product_key, order_year, sum(quantity) AS units, sum(sale_amt) AS amount
    FROM labelled_star
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND sale_amt > 0
    GROUP BY ALL
), whole AS (
    SELECT category_name, order_year, sum(amount)::BIGINT AS revenue FROM sold GROUP BY ALL
), kept AS (
    SELECT b.category_name, b.order_year, sum(a.amount) AS earlier, sum(b.amount) AS later,
           sum(a.amount)::DOUBLE * sum(b.units) / sum(a.units) AS volume,
           sum(b.units * (a.amount / a.units)) AS mix
    FROM sold AS a
    JOIN sold AS b ON a.product_key = b.product_key AND a.order_year + 1 = b.order_year
    GROUP BY ALL
)
SELECT b.category_name, b.order_year, a.revenue AS revenue_before,
       coalesce(earlier, 0)::BIGINT AS kept_before, coalesce(volume, 0) AS after_volume,
       coalesce(mix, 0) AS after_mix, coalesce(later, 0)::BIGINT AS kept_revenue, b.revenue
FROM whole AS a
JOIN whole AS b
  ON a.category_name IS NOT DISTINCT FROM b.category_name AND a.order_year + 1 = b.order_year
LEFT JOIN kept AS k
  ON k.category_name IS NOT DISTINCT FROM b.category_name AND k.order_year = b.order_year
