-- uses: cluster_members, model_features, plotted_values
WITH binned AS (
    SELECT model_name, id, segment, feature, position,
           least(49, coalesce(50 * (millionths - min(millionths) OVER same)
                 // nullif(max(millionths) OVER same - min(millionths) OVER same, 0), 0))::INT
               AS bin
    FROM cluster_members JOIN model_features USING (model_name)
    JOIN plotted_values USING (id, feature)
    WINDOW same AS (PARTITION BY model_name, feature)
)
SELECT model_name, x.feature AS feature_x, y.feature AS feature_y, x.segment, x.bin AS bin_x,
       y.bin AS bin_y, count(*) AS n_customers
FROM binned x JOIN binned y USING (model_name, id) WHERE x.position < y.position GROUP BY ALL
