-- uses: customer_feature_values, model_features
WITH coordinates AS (
    SELECT model_name, id, axis, sum(loadings[axis] * ((value - center) / spread - origin)) AS x
    FROM customer_feature_values JOIN model_features USING (feature),
         generate_series(1, len(loadings)) axes(axis)
    WHERE orders > 1
    GROUP BY model_name, id, axis HAVING count(value) = count(*)
)
SELECT model_name, id, list(x ORDER BY axis) AS point FROM coordinates GROUP BY ALL
