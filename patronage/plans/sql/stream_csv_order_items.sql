-- uses: csv_record_fields, load_shop_tables
WITH records AS (
    SELECT record_id, list(value ORDER BY column_no) AS v
    FROM csv_record_fields JOIN load_shop_tables USING (record_id)
    WHERE table_name = 'shop_order_items' AND verdict IN ('loaded', 'missing_parent')
    GROUP BY record_id
)
SELECT record_id, v[1]::BIGINT AS id, v[2]::BIGINT AS order_id, v[3]::BIGINT AS user_id,
       v[4]::BIGINT AS product_id, v[5]::BIGINT AS inventory_item_id, v[6] AS status,
       v[7]::TIMESTAMP AS created_at, v[8]::TIMESTAMP AS shipped_at,
       v[9]::TIMESTAMP AS delivered_at, v[10]::TIMESTAMP AS returned_at,
       v[11]::DECIMAL(10, 2) AS sale_price
FROM records
