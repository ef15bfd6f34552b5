-- uses: cluster_members, model_clusters, model_features, customer_feature_values
WITH centroids AS (
    SELECT *, (origin + list_dot_product(centroid, loadings)) * spread + center AS centroid_value
    FROM model_clusters JOIN model_features USING (model_name)
), ranks AS (
    SELECT model_name, cluster, row_number() OVER (
        PARTITION BY model_name ORDER BY list(centroid_value ORDER BY position), cluster) AS place
    FROM centroids GROUP BY model_name, cluster
), members AS (
    SELECT model_name, cluster, feature, count(*) AS n, avg(value) AS member_mean
    FROM cluster_members JOIN customer_feature_values USING (id) GROUP BY ALL
)
SELECT model_name, cluster, feature, segment, place::INT AS centroid_rank, centroid_value,
       coalesce(n, 0) AS n_customers, member_mean, (member_mean - centroid_value) / spread AS drift
FROM centroids JOIN ranks USING (model_name, cluster)
LEFT JOIN members USING (model_name, cluster, feature)
