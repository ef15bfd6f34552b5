-- uses: cluster_members, model_clusters
SELECT model_name, cluster, count(id) AS n_customers, coalesce(sum(distance ** 2), 0) AS inertia,
       sum(inertia) OVER (PARTITION BY model_name) AS model_inertia
FROM model_clusters LEFT JOIN cluster_members USING (model_name, cluster)
GROUP BY model_name, cluster
