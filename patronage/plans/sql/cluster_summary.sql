-- uses: cluster_members, model_features, customer_feature_values
WITH shown AS (
    SELECT model_name, feature, position FROM model_features
    UNION ALL SELECT 'loyalty', 'std_days_to_order', 99
), described AS (
    SELECT model_name, cluster, feature, position, count(value) AS n_values, avg(value) AS mean,
           round(stddev_samp(value), 9) AS std, min(value) AS minimum,
           quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3, max(value) AS maximum
    FROM cluster_members JOIN shown USING (model_name)
    JOIN customer_feature_values USING (id, feature) GROUP BY ALL
), ranks AS (
    SELECT model_name, cluster, row_number() OVER (
        PARTITION BY model_name ORDER BY list(mean ORDER BY position), cluster) AS place
    FROM described GROUP BY model_name, cluster
)
SELECT model_name, cluster, feature, place::INT AS cluster_rank, n_values, mean, std, minimum, q1,
       median, q3, maximum
FROM described JOIN ranks USING (model_name, cluster)
