-- uses: merge_item_changes, merged_accounts
WITH bought AS (
    SELECT email, order_id, item.created_at, sale_price, product_category AS category
    FROM merge_item_changes item
    JOIN shop_users ON shop_users.id = user_id
    LEFT JOIN shop_inventory_items unit ON unit.id = inventory_item_id
        AND product_distribution_center_id IN (SELECT id FROM shop_distribution_centers)
    WHERE status NOT IN ('Cancelled', 'Returned')
), placed AS (
    SELECT email, min(created_at) AS placed_at, sum(sale_price) AS amount,
           date_sub('day', lag(placed_at) OVER (PARTITION BY email ORDER BY placed_at), placed_at)
               AS gap
    FROM bought GROUP BY email, order_id
), rhythm AS (
    SELECT email, count(*) AS n, min(placed_at) AS first_order_timestamp,
           max(placed_at) AS last_order_timestamp, round(avg(gap))::INT AS avg_days_to_order,
           round(round(coalesce(stddev_samp(gap), 0), 10))::INT AS std_days_to_order,
           avg(amount)::DOUBLE AS avg_order_value
    FROM placed GROUP BY email
), taste AS (
    SELECT email, avg(sale_price)::DOUBLE AS avg_item_value,
           count(DISTINCT category)::INT AS n_categories
    FROM bought GROUP BY email
), favourite AS (
    SELECT email, category AS fav_category FROM bought GROUP BY email, category
    QUALIFY row_number() OVER (
        PARTITION BY email ORDER BY sum(sale_price) DESC NULLS FIRST, category NULLS LAST) = 1
), owners AS (
    SELECT user_id FROM merge_item_changes WHERE outcome != 'kept'
    UNION SELECT user_id FROM shop_order_items WHERE id IN (SELECT id FROM shop_item_changes)
)
SELECT id, coalesce(n, 0)::INT AS n_orders, first_order_timestamp, last_order_timestamp,
       avg_days_to_order, std_days_to_order, avg_item_value, avg_order_value, n_categories,
       fav_category,
       email IN (SELECT email FROM shop_users JOIN owners ON id = user_id) AS refreshed
FROM merged_accounts
LEFT JOIN rhythm USING (email) LEFT JOIN taste USING (email) LEFT JOIN favourite USING (email)
