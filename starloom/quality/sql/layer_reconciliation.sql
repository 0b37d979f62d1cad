-- reads sales_with_raw_measures as crm_sales_details
SELECT order_month, raw_lines, raw_amount, silver_amount, fact_rows, fact_amount, matched_amount
FROM (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS raw_lines,
           sum(coalesce(raw_sales, 0))::BIGINT AS raw_amount,
           sum(coalesce(sls_sales, 0))::BIGINT AS silver_amount
    FROM clean_sales GROUP BY ALL
) JOIN (
    SELECT date_trunc('month', order_date)::DATE AS fact_month, count(*) AS fact_rows,
           sum(coalesce(sale_amt, 0))::BIGINT AS fact_amount,
           coalesce(sum(sale_amt) FILTER (product_key > 0 AND customer_key > 0), 0)::BIGINT
               AS matched_amount
    FROM fact_sales GROUP BY ALL
) ON order_month IS NOT DISTINCT FROM fact_month
