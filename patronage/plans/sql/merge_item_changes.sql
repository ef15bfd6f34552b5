WITH winners AS (
    SELECT * FROM shop_item_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS change_id, 'kept' AS outcome
FROM shop_order_items WHERE id NOT IN (SELECT id FROM winners)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at),
       IF(id IN (SELECT id FROM shop_order_items), 'updated', 'inserted') AS outcome
FROM winners
