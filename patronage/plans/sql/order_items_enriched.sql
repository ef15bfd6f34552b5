-- uses: unit_attributes, buyer_attributes
SELECT * REPLACE (sale_price::DOUBLE AS sale_price)
FROM shop_order_items
LEFT JOIN unit_attributes USING (inventory_item_id) LEFT JOIN buyer_attributes USING (user_id)
