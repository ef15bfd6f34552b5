-- One row per declared column. "!" marks a required one, and "->" names its parent table.
WITH declared(table_name, fields) AS (VALUES
    ('shop_distribution_centers',
     ['id bigint!', 'name string(255)!', 'latitude double!', 'longitude double!']),
    ('shop_products',
     ['id bigint!', 'cost money!', 'category string(255)', 'name string(255)', 'brand string(255)',
      'retail_price money', 'department string(255)', 'sku string(255)',
      'distribution_center_id bigint! -> shop_distribution_centers']),
    ('shop_inventory_items',
     ['id bigint!', 'product_id bigint! -> shop_products', 'created_at time!', 'sold_at time',
      'cost money!', 'product_category string(255)', 'product_name string(255)',
      'product_brand string(255)', 'product_retail_price money', 'product_department string(255)',
      'product_sku string(255)',
      'product_distribution_center_id bigint! -> shop_distribution_centers']),
    ('shop_users',
     ['id bigint!', 'first_name string(255)', 'last_name string(255)', 'email string(255)!',
      'age int', 'gender string(10)', 'state string(50)', 'street_address string(255)',
      'postal_code string(20)', 'city string(255)', 'country string(255)', 'latitude double',
      'longitude double', 'traffic_source string(255)', 'created_at time!']),
    ('shop_orders',
     ['order_id bigint!', 'user_id bigint! -> shop_users', 'status string(50)', 'gender string(10)',
      'created_at time!', 'returned_at time', 'shipped_at time', 'delivered_at time',
      'num_of_item int!']),
    ('shop_order_items',
     ['id bigint!', 'order_id bigint! -> shop_orders', 'user_id bigint! -> shop_users',
      'product_id bigint! -> shop_products', 'inventory_item_id bigint -> shop_inventory_items',
      'status string(50)', 'created_at time!', 'shipped_at time', 'delivered_at time',
      'returned_at time', 'sale_price money']),
    ('shop_events',
     ['id bigint!', 'user_id bigint', 'sequence_number int!', 'session_id string(255)',
      'created_at time!', 'ip_address string', 'city string(255)', 'state string(255)',
      'postal_code string(20)', 'browser string(255)', 'traffic_source string(255)', 'uri string',
      'event_type string(255)'])
), listed AS (
    SELECT table_name, len(fields) AS width, unnest(fields) AS field,
           generate_subscripts(fields, 1) AS column_no
    FROM declared
)
SELECT table_name, width, column_no, split_part(field, ' ', 1) AS column_name,
       regexp_extract(field, ' (\w+)', 1) AS data_type, contains(field, '!') AS required,
       TRY_CAST(regexp_extract(field, '\((\d+)\)', 1) AS INT) AS max_length,
       nullif(split_part(field, ' -> ', 2), '') AS parent
FROM listed
