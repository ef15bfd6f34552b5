-- uses: customer_points, model_clusters
SELECT model_name, id, cluster, segment, point, list_distance(point, centroid) AS distance
FROM customer_points JOIN model_clusters USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name, id ORDER BY distance, cluster) = 1
