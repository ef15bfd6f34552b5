-- uses: users_enriched
SELECT tier, count(id) AS n_customers, count(id) / nullif(sum(count(id)) OVER (), 0) AS share
FROM (VALUES ('never', 0), ('one_off', 1), ('repeat', 2)) tiers(tier, orders)
LEFT JOIN users_enriched ON least(n_orders, 2) = orders
GROUP BY tier
