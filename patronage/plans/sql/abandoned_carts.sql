-- uses: purchases
WITH carts AS (
    SELECT session_id, user_id, created_at AS cart_at FROM shop_events cart
    WHERE event_type = 'cart' AND session_id IS NOT NULL AND NOT EXISTS (
        FROM shop_events WHERE session_id = cart.session_id AND event_type = 'purchase')
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT session_id, user_id, email, cart_at,
       (SELECT uri FROM shop_events page
        WHERE page.session_id = carts.session_id AND event_type = 'product'
          AND page.created_at <= cart_at
        ORDER BY page.created_at DESC, page.id DESC LIMIT 1) AS product_uri
FROM carts JOIN shop_users ON id = user_id
WHERE NOT EXISTS (
    FROM purchases WHERE purchases.email = shop_users.email
     AND purchases.created_at BETWEEN cart_at AND cart_at + INTERVAL 7 DAY)
