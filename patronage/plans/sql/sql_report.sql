SELECT country, count(*) AS n_orders, count(DISTINCT user_id) AS n_accounts,
       sum(num_of_item)::BIGINT AS n_items, max(returned_at) AS last_returned_at
FROM shop_orders LEFT JOIN shop_users ON id = user_id
WHERE status = 'Returned' GROUP BY country
