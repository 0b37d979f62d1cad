-- The star with labels and order numbers in the form in which reports group them.
SELECT * REPLACE (upper(rtrim(country, ' ')) AS country,
                  upper(rtrim(category_name, ' ')) AS category_name,
                  upper(rtrim(subcategory, ' ')) AS subcategory,
                  upper(rtrim(sales_order_number, ' ')) AS sales_order_number,
                  coalesce(sale_amt, 0) AS sale_amt, coalesce(quantity, 0) AS quantity),
       year(order_date)::INTEGER AS order_year, date_trunc('month', order_date)::DATE AS order_month
FROM star
