WITH visits AS (SELECT DISTINCT customer_id, sls_order_dt AS day FROM known_buyer_sales)
SELECT report_date, count(DISTINCT customer_id) FILTER (day = report_date) AS active_day,
       count(DISTINCT customer_id) FILTER (day > report_date - 30) AS active_month,
       count(DISTINCT customer_id) AS active_year
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_date
      FROM visits)
LEFT JOIN visits ON day <= report_date AND day > report_date - 365
GROUP BY report_date
