SELECT p.*, c.cat, c.subcat, c.maintenance
FROM current_product_versions AS p
LEFT JOIN erp_px_cat_g1v2 AS c ON upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' '))
