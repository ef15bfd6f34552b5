-- uses: users_enriched, cluster_members
SELECT c.id, n_orders, loyalty.cluster AS loyalty_cluster,
       CASE n_orders WHEN 0 THEN 'Never Ordered' WHEN 1 THEN 'One-Off Purchasers'
            ELSE loyalty.segment END AS loyalty_segment,
       basket.cluster AS order_value_cluster, basket.segment AS order_value_segment
FROM users_enriched c
LEFT JOIN cluster_members loyalty ON loyalty.id = c.id AND loyalty.model_name = 'loyalty'
LEFT JOIN cluster_members basket ON basket.id = c.id AND basket.model_name = 'order_value'
