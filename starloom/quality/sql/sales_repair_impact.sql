-- reads sales_with_raw_measures as crm_sales_details
SELECT CASE WHEN raw_sales IS NULL THEN 'missing'
            WHEN raw_sales <= 0 THEN 'not_positive'
            WHEN raw_sales <> sls_quantity * abs(raw_price::BIGINT) THEN 'mismatch'
            ELSE 'none' END AS amount_fault,
       CASE WHEN raw_price IS NULL THEN 'missing'
            WHEN raw_price <= 0 THEN 'not_positive'
            ELSE 'none' END AS price_fault,
       count(*) AS line_count, sum(coalesce(raw_sales, 0))::BIGINT AS raw_amount,
       sum(coalesce(sls_sales, 0))::BIGINT AS silver_amount,
       count(*) FILTER (NOT adds_up) AS still_wrong
FROM checked_sales
GROUP BY ALL
