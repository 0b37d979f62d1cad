SELECT country, order_month, count(*) AS line_count,
       count(*) FILTER (shipping_date > due_date) AS late_lines,
       late_lines / line_count AS late_share, sum(days) / line_count AS avg_days,
       list(days ORDER BY days)[(line_count + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * line_count + 9) // 10] AS p90_days
FROM (SELECT *, (shipping_date - order_date)::INTEGER AS days FROM labelled_star)
WHERE days >= 0 AND due_date IS NOT NULL
GROUP BY country, order_month
