SELECT upper(rtrim(id, ' ')) AS category_id, count(*) FILTER (used) AS current_products,
       count(*) FILTER (NOT used) AS category_rows,
       CASE WHEN category_rows = 0 THEN 'unlisted' WHEN category_rows > 1 THEN 'repeated'
            WHEN current_products = 0 THEN 'unused' ELSE 'ok' END AS status
FROM (SELECT cat_id AS id, true AS used FROM current_product_versions
      UNION ALL SELECT id, false FROM erp_px_cat_g1v2)
WHERE id IS NOT NULL
GROUP BY category_id
