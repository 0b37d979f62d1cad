SELECT upper(rtrim(sls_ord_num, ' ')) AS order_number,
       upper(rtrim(sls_prd_key, ' ')) AS product_number,
       count(*) AS line_count, count(*) FILTER (copy_no = 1) AS distinct_lines,
       coalesce(sum(sls_sales) FILTER (copy_no > 1), 0)::BIGINT AS copied_amount
FROM (SELECT *, row_number() OVER (PARTITION BY line) AS copy_no FROM crm_sales_details AS line)
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
GROUP BY ALL
HAVING line_count > 1
