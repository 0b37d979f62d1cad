-- reads sales_and_sendings as crm_sales_details
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
       upper(rtrim(sls_prd_key, ' ')) AS product_number,
       count(*) FILTER (stays) AS line_count,
       coalesce(sum(sls_quantity) FILTER (stays), 0)::BIGINT AS quantity,
       coalesce(sum(sls_sales) FILTER (stays), 0)::BIGINT AS revenue,
       revenue - coalesce(sum(sls_sales) FILTER (update_id IS NULL), 0)::BIGINT AS revenue_change
FROM clean_sales
GROUP BY order_month, product_number
