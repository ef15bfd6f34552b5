SELECT model_name, cluster::INT AS cluster, centroids[cluster + 1] AS centroid,
       label_map ->> ('$."' || cluster || '"') AS segment
FROM shop_segment_models, range(len(centroids)) clusters(cluster)
