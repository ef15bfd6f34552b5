-- uses: plotted_values, explored_features
WITH wanted AS (
    SELECT 2 AS min_orders, 50 AS bins, feature FROM explored_features
    UNION ALL SELECT 2, 50, unnest(['active_days', 'inactive_days', 'std_days_to_order'])
    UNION ALL SELECT 3, 100, unnest(['avg_days_to_order', 'std_days_to_order', 'active_days'])
    UNION ALL SELECT 5, 100, unnest(['avg_days_to_order', 'std_days_to_order'])
), gathered AS (
    SELECT min_orders, bins, feature, list(millionths) AS points,
           IF(min(millionths) = max(millionths), 500000, 0) AS margin,
           min(millionths) - margin AS low, max(millionths) + margin AS high
    FROM wanted JOIN plotted_values USING (feature)
    WHERE orders >= min_orders GROUP BY min_orders, bins, feature
)
SELECT min_orders, feature, bin_no::INT AS bin_no, low / 1e6 AS range_min, high / 1e6 AS range_max,
       len([p FOR p IN points IF least(bins * (p - low) // (high - low), bins - 1) = bin_no])
           AS n_customers
FROM gathered, range(bins) numbers(bin_no)
