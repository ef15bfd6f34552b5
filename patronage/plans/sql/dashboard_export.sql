-- uses: order_items_enriched, users_enriched
WITH cells AS (
    UNPIVOT (
        SELECT 'order_items_enriched' AS export_name,
               {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM order_items_enriched
        UNION ALL BY NAME
        SELECT 'users_enriched' AS export_name,
               {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM users_enriched
        UNION ALL BY NAME
        SELECT 'orders' AS export_name,
               {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM shop_orders
    ) ON COLUMNS(* EXCLUDE export_name) INTO NAME column_name VALUE cell
)
SELECT export_name, column_name, count(*) AS n_rows, count(*) - count(cell.text) AS n_null,
       sum(CASE cell.kind WHEN 'VARCHAR' THEN length(cell.text)
                WHEN 'TIMESTAMP' THEN epoch(TRY_CAST(cell.text AS TIMESTAMP))
                ELSE TRY_CAST(cell.text AS DOUBLE) END) AS total
FROM cells GROUP BY ALL
