SELECT unit.id AS inventory_item_id, cost::DOUBLE AS cost, product_category, product_department,
       coalesce(unit.product_brand, '<<NO_BRAND>>') AS product_brand,
       coalesce(unit.product_name,
                printf('%s - %s - %s', coalesce(unit.product_brand, '<<NO_BRAND>>'),
                       coalesce(product_department, ''), coalesce(product_category, '')))
           AS product_name,
       center.name AS distribution_center
FROM shop_inventory_items unit
JOIN shop_distribution_centers center ON center.id = product_distribution_center_id
