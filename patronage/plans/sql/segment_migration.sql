-- uses: customer_segments, merged_accounts, order_gaps, model_clusters
WITH earlier AS (
    SELECT email, count(*) AS n,
           MAP {'n_orders': n, 'avg_days_to_order': round(avg(days_to_order))} AS figures
    FROM order_gaps WHERE created_at < TIMESTAMP '2024-01-01' GROUP BY email
), scaled AS (
    SELECT email, n, model_name, axes,
           [(figures[features[i]] - center[i]) / spread[i] - origin[i]
            FOR i IN generate_series(1, len(features))] AS z
    FROM earlier, shop_segment_models WHERE model_name = 'loyalty' AND n > 1
), named AS (
    SELECT email, segment FROM scaled JOIN model_clusters USING (model_name)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY
        list_distance([list_dot_product(axis, z) FOR axis IN axes], centroid), cluster) = 1
)
SELECT CASE WHEN n IS NULL THEN 'Never Ordered' WHEN n = 1 THEN 'One-Off Purchasers'
            ELSE segment END AS from_segment,
       loyalty_segment AS to_segment, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
FROM customer_segments JOIN merged_accounts USING (id)
LEFT JOIN earlier USING (email) LEFT JOIN named USING (email)
GROUP BY from_segment, to_segment
