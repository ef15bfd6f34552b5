-- uses: order_items_enriched
WITH spans AS (
    SELECT count(DISTINCT product_category)::INT AS n_categories
    FROM order_items_enriched GROUP BY order_id
)
SELECT n_categories, count(*) AS n_orders,
       n_categories = (SELECT max(n_categories) FROM spans) AS is_maximum
FROM spans GROUP BY n_categories
