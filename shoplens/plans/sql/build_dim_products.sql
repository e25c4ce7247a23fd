-- Products with the English category name, else the original.
SELECT p.product_id AS product_key, coalesce(n.category_name_english, p.product_category_name) AS category_name
FROM catalog_products p LEFT JOIN category_names n ON n.category_name = p.product_category_name
