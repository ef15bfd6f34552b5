-- uses: order_items_enriched
WITH sold AS (
    SELECT item.*, email, date_trunc('month', item.created_at)::DATE AS sale_month
    FROM order_items_enriched item LEFT JOIN shop_users ON shop_users.id = user_id
    WHERE status NOT IN ('Cancelled', 'Returned')
)
SELECT (3 - bit_count(grouping(sale_month, product_department, product_category)))::INT AS depth,
       sale_month, product_department, product_category, count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT email) AS n_customers,
       sum(sale_price::DECIMAL(18, 2))::DOUBLE AS revenue,
       sum(sale_price::DECIMAL(18, 2) - cost::DECIMAL(18, 2))::DOUBLE AS margin
FROM sold GROUP BY ROLLUP (sale_month, product_department, product_category) HAVING count(*) > 0
