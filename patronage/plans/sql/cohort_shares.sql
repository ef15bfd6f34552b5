-- uses: users_enriched
SELECT min_orders, count(id) AS n_repeat_buyers,
       count(*) FILTER (n_orders >= min_orders) AS n_customers,
       ((20000 * n_customers + n_repeat_buyers) // nullif(2 * n_repeat_buyers, 0)) / 100
           AS percent_of_repeat
FROM (VALUES (3), (5)) cuts(min_orders) LEFT JOIN users_enriched ON n_orders > 1
GROUP BY min_orders
