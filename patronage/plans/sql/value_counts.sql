-- uses: base_table_cells
SELECT table_name, column_name, text AS value_text, count(*) AS n_rows,
       rank() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC) AS frequency_rank
FROM base_table_cells
WHERE list_contains(CASE table_name
    WHEN 'shop_order_items' THEN ['status']
    WHEN 'shop_users' THEN ['gender', 'city', 'state', 'country', 'traffic_source']
    WHEN 'shop_inventory_items' THEN ['product_name', 'product_category', 'product_brand',
                                      'product_department', 'product_distribution_center_id']
    WHEN 'shop_orders' THEN ['status', 'gender'] END, column_name)
GROUP BY table_name, column_name, text
