SELECT order_id, header.order_id IS NOT NULL AS has_header, num_of_item, count(id) AS n_items,
       count(id) FILTER (header.order_id IS NOT NULL AND item.status IS DISTINCT FROM header.status)
           AS n_other_status,
       count(id) FILTER (item.user_id != header.user_id) AS n_other_user
FROM shop_orders header FULL JOIN shop_order_items item USING (order_id)
GROUP BY 1, 2, 3
HAVING NOT has_header OR n_items = 0 OR n_items != num_of_item OR n_other_status > 0
    OR n_other_user > 0
