WITH RECURSIVE contents AS (
    SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS basket, upper(rtrim(cat_id, ' ')) AS category
    FROM crm_sales_details
    JOIN current_product_versions ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
    WHERE sls_ord_num IS NOT NULL
), grown(basket, members, baskets) AS (
    SELECT basket, []::VARCHAR[], count(*) OVER () FROM (SELECT DISTINCT basket FROM contents)
    UNION ALL
    SELECT basket, list_append(members, category), baskets
    FROM grown JOIN contents USING (basket)
    WHERE len(members) = 0 OR category > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, category) >= greatest(5, baskets / 1000)
)
SELECT array_to_string(members, ',') AS categories, len(members)::INTEGER AS set_size,
       count(*) AS orders, count(*) / baskets AS support
FROM grown
WHERE len(members) > 0
GROUP BY members, baskets
