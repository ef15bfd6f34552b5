-- uses: order_items_enriched
SELECT email, item.*, item.sale_price::DECIMAL(10, 2) AS price
FROM order_items_enriched item JOIN shop_users ON shop_users.id = user_id
WHERE status NOT IN ('Cancelled', 'Returned')
