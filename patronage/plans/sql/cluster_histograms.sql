-- uses: cluster_members, model_features, plotted_values
WITH members AS (
    SELECT * FROM cluster_members JOIN model_features USING (model_name)
    JOIN plotted_values USING (id, feature)
), overall AS (
    SELECT model_name, feature, min(millionths) / 1e6 AS overall_min,
           max(millionths) / 1e6 AS overall_max, avg(millionths) / 1e6 AS overall_mean
    FROM members GROUP BY ALL
), gathered AS (
    SELECT model_name, cluster, feature, list(millionths) AS points,
           IF(min(millionths) = max(millionths), 500000, 0) AS margin,
           min(millionths) - margin AS low, max(millionths) + margin AS high
    FROM members GROUP BY model_name, cluster, feature
), counted AS (
    SELECT model_name, cluster, feature, bin_no::INT AS bin_no, low / 1e6 AS range_min,
           high / 1e6 AS range_max,
           len([p FOR p IN points IF least(20 * (p - low) // (high - low), 19) = bin_no])
               AS n_customers,
           list_avg(points) / 1e6 AS cluster_mean
    FROM gathered, range(20) numbers(bin_no)
)
SELECT counted.* EXCLUDE (cluster_mean),
       max(n_customers) OVER (PARTITION BY model_name, cluster, feature) AS tallest_bin,
       cluster_mean, overall_min, overall_max, overall_mean
FROM counted JOIN overall USING (model_name, feature)
