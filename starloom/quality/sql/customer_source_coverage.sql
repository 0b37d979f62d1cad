SELECT upper(rtrim(number, ' ')) AS customer_number, count(*) FILTER (source = 1) AS crm_rows,
       count(*) FILTER (source = 2) AS demographic_rows,
       count(*) FILTER (source = 3) AS location_rows
FROM (SELECT cst_key AS number, 1 AS source FROM silver_customers
      UNION ALL SELECT cid, 2 FROM silver_demographics
      UNION ALL SELECT cid, 3 FROM silver_locations)
WHERE number IS NOT NULL
GROUP BY ALL
HAVING [crm_rows, demographic_rows, location_rows] <> [1, 1, 1]
