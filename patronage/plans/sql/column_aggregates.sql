-- uses: base_table_cells
WITH wanted(table_name, statistics, names) AS (VALUES
    ('shop_order_items', 'count', 'id'),
    ('shop_order_items', 'count_distinct', 'order_id user_id product_id inventory_item_id status'),
    ('shop_order_items', 'min max avg', 'sale_price'),
    ('shop_order_items', 'min max', 'created_at shipped_at delivered_at returned_at'),
    ('shop_users', 'count', 'id'),
    ('shop_users', 'count_distinct',
     'first_name last_name email gender state postal_code city country traffic_source'),
    ('shop_users', 'min max avg stddev', 'age'),
    ('shop_users', 'min max', 'created_at'),
    ('shop_inventory_items', 'count', 'id'),
    ('shop_inventory_items', 'count_distinct', 'product_name product_category product_brand'),
    ('shop_inventory_items', 'count_distinct', 'product_department product_distribution_center_id'),
    ('shop_inventory_items', 'min max avg stddev', 'cost product_retail_price'),
    ('shop_orders', 'min max avg stddev', 'num_of_item')
), requests AS (
    SELECT table_name, column_name, statistic
    FROM wanted, unnest(split(names, ' ')) c(column_name),
         unnest(split(statistics, ' ')) s(statistic)
), cells AS (
    SELECT *, IF(kind IN ('INTEGER', 'DECIMAL(10,2)'), text, NULL)::DOUBLE AS number,
           IF(kind = 'TIMESTAMP', text, NULL)::TIMESTAMP AS moment
    FROM base_table_cells
)
SELECT table_name, column_name, statistic,
       CASE statistic WHEN 'count' THEN count(kind) WHEN 'count_distinct' THEN count(DISTINCT text)
            WHEN 'min' THEN min(number) WHEN 'max' THEN max(number) WHEN 'avg' THEN avg(number)
            ELSE stddev_samp(number) END AS number_value,
       CASE statistic WHEN 'min' THEN min(moment) WHEN 'max' THEN max(moment) END AS time_value
FROM requests LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, statistic
