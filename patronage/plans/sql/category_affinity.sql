-- uses: order_items_enriched
WITH members AS (
    SELECT order_id, product_category AS category, count(*) OVER (PARTITION BY category) AS n
    FROM order_items_enriched
    WHERE status NOT IN ('Cancelled', 'Returned') AND product_category IS NOT NULL
    GROUP BY order_id, category
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_both, a.n AS n_a,
       b.n AS n_b, count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b USING (order_id) WHERE a.category < b.category
GROUP BY a.category, b.category, a.n, b.n
