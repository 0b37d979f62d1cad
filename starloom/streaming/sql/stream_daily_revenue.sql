-- reads newest_sendings as crm_sales_details
SELECT sls_order_dt AS order_date, count(*) AS line_count,
       count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS orders,
       sum(coalesce(sls_sales, 0))::BIGINT AS revenue
FROM clean_sales
GROUP BY sls_order_dt
