-- uses: purchases, merged_accounts, customer_segments
WITH demand AS (
    SELECT order_value_segment, category, product_id, name AS product_name,
           count(DISTINCT email) AS n_customers, count(*) AS n_items, sum(price)::DOUBLE AS revenue
    FROM purchases JOIN merged_accounts USING (email)
    JOIN customer_segments ON customer_segments.id = merged_accounts.id
    LEFT JOIN shop_products ON shop_products.id = product_id
    WHERE order_value_segment IS NOT NULL GROUP BY ALL
)
SELECT order_value_segment, category,
       (row_number() OVER (PARTITION BY order_value_segment, category
                           ORDER BY n_customers DESC, n_items DESC, product_id))::INT
           AS product_rank,
       product_id, product_name, n_customers, n_items, revenue
FROM demand QUALIFY product_rank <= 10
