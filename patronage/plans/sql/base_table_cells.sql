-- One row per cell of the seven base tables, with its type and its value as text.
SELECT table_name, column_name, cell.kind, cell.text
FROM (
    UNPIVOT (
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR},
               'shop_distribution_centers' AS table_name FROM shop_distribution_centers
        UNION ALL BY NAME
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR},
               'shop_products' AS table_name FROM shop_products
        UNION ALL BY NAME
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR},
               'shop_inventory_items' AS table_name FROM shop_inventory_items
        UNION ALL BY NAME
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR},
               'shop_users' AS table_name FROM shop_users
        UNION ALL BY NAME
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR},
               'shop_orders' AS table_name FROM shop_orders
        UNION ALL BY NAME
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR},
               'shop_order_items' AS table_name FROM shop_order_items
        UNION ALL BY NAME
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR},
               'shop_events' AS table_name FROM shop_events
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE cell
)
