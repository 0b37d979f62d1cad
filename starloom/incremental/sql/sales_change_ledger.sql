-- reads all_sent_lines as crm_sales_details
WITH items AS (
    SELECT upper(rtrim(sls_ord_num, ' ')) AS order_number,
           coalesce(received_at, TIMESTAMP '-infinity') AS sent,
           {'product': upper(rtrim(sls_prd_key, ' ')), 'day': sls_order_dt} AS item,
           count(*) AS lines, coalesce(sum(sls_quantity), 0) AS units,
           coalesce(sum(sls_sales), 0) AS amount
    FROM clean_sales
    WHERE sls_ord_num IS NOT NULL
    GROUP BY ALL
), sendings AS (
    SELECT *, lag(sent) OVER (PARTITION BY order_number ORDER BY sent) AS previous
    FROM (SELECT DISTINCT order_number, sent FROM items)
), replaced AS (
    SELECT i.* REPLACE (s.sent AS sent)
    FROM sendings AS s JOIN items AS i ON i.order_number = s.order_number AND i.sent = s.previous
)
SELECT order_number, sent AS received_at, item['product'] AS product_number,
       item['day'] AS order_date,
       CASE WHEN a.lines IS NULL THEN 'added' WHEN b.lines IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       coalesce(b.lines, 0) - coalesce(a.lines, 0) AS line_change,
       (coalesce(b.units, 0) - coalesce(a.units, 0))::BIGINT AS quantity_change,
       (coalesce(b.amount, 0) - coalesce(a.amount, 0))::BIGINT AS amount_change
FROM replaced AS a FULL JOIN items AS b USING (order_number, sent, item)
WHERE isfinite(sent) AND (line_change <> 0 OR quantity_change <> 0 OR amount_change <> 0)
