-- uses: merge_item_changes, unit_attributes, buyer_attributes
SELECT * EXCLUDE (change_id, outcome) REPLACE (sale_price::DOUBLE AS sale_price), change_id
FROM merge_item_changes
LEFT JOIN unit_attributes USING (inventory_item_id) LEFT JOIN buyer_attributes USING (user_id)
WHERE outcome != 'kept'
