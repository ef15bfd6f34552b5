SELECT (row_number() OVER (ORDER BY created_at DESC, id))::INT AS row_no,
       id, order_id, user_id, created_at, returned_at, sale_price
FROM shop_order_items WHERE status = 'Returned' QUALIFY row_no <= 10
