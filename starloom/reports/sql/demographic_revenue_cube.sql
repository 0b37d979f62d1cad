SELECT coalesce(gender, 'all') AS gender, coalesce(marital_status, 'all') AS marital_status,
       coalesce(band, 'all') AS age_band, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers, sum(sale_amt)::BIGINT AS revenue
FROM (
    SELECT *, order_year - year(birthdate) AS age,
           CASE WHEN age IS NULL THEN 'n/a' WHEN age < 30 THEN 'under 30'
                WHEN age < 50 THEN '30 to 49' ELSE '50 and over' END AS band
    FROM labelled_star WHERE customer_key IS NOT NULL
) AS sales
GROUP BY CUBE (sales.gender, sales.marital_status, band)
HAVING count(*) > 0
