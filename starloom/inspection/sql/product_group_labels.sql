SELECT prd_id, prd_key, coalesce(subcat, cat, cat_id) AS group_label FROM products_with_categories
