-- uses: customer_feature_values
SELECT DISTINCT feature, value::BIGINT AS feature_value,
       count(*) OVER (PARTITION BY feature, value) AS n_customers,
       count(*) OVER rising AS cumulative_count, cume_dist() OVER rising AS cumulative_share
FROM customer_feature_values
WHERE orders > 1 AND value IS NOT NULL AND feature IN ('fav_cat_purchases', 'n_categories')
WINDOW rising AS (PARTITION BY feature ORDER BY value)
