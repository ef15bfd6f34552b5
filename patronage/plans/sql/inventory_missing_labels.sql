SELECT id, product_id, product_department, product_category,
       product_name IS NULL AS name_missing, product_brand IS NULL AS brand_missing,
       coalesce(product_brand, '<<NO_BRAND>>') AS filled_brand,
       coalesce(product_name, printf('%s - %s - %s', filled_brand, coalesce(product_department, ''),
                                     coalesce(product_category, ''))) AS filled_name
FROM shop_inventory_items WHERE name_missing OR brand_missing
