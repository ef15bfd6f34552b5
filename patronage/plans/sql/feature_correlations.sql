-- uses: customer_feature_values, explored_features
WITH known AS (
    SELECT * FROM customer_feature_values JOIN explored_features USING (feature)
    WHERE orders > 1 AND value IS NOT NULL
), measured AS (
    SELECT x.feature AS feature_x, y.feature AS feature_y, count(*) AS n,
           IF(min(x.value) < max(x.value) AND min(y.value) < max(y.value),
              round(corr(x.value, y.value), 9), NULL) AS pearson_r
    FROM known x JOIN known y USING (id) GROUP BY x.feature, y.feature
)
SELECT feature_x, feature_y, coalesce(n, 0) AS n_pairs, pearson_r
FROM (SELECT * FROM explored_features x(feature_x), explored_features y(feature_y))
LEFT JOIN measured USING (feature_x, feature_y)
