-- uses: plotted_values
WITH binned AS (
    SELECT min_orders, id, lifetime_status, feature,
           min(millionths) OVER same AS least_of, max(millionths) OVER same - least_of AS span,
           feature IN ('n_orders') AS is_count,
           IF(is_count, millionths // 1000000,
              least(49, coalesce(50 * (millionths - least_of) // nullif(span, 0), 0)))::INT AS bin,
           IF(is_count, bin, (least_of + bin * span / 50) / 1e6) AS low,
           IF(is_count, bin, (least_of + (bin + 1) * span / 50) / 1e6) AS high
    FROM plotted_values JOIN (VALUES (3), (4), (5), (6), (11)) cohorts(min_orders)
        ON orders >= min_orders
    WINDOW same AS (PARTITION BY min_orders, feature)
)
SELECT min_orders, x.feature AS feature_x, y.feature AS feature_y, x.lifetime_status,
       x.bin AS bin_x, y.bin AS bin_y, x.low AS x_low, x.high AS x_high, y.low AS y_low,
       y.high AS y_high, count(*) AS n_customers
FROM binned x JOIN binned y USING (min_orders, id)
WHERE list_contains(CASE x.feature || ' ' || y.feature
    WHEN 'avg_days_to_order std_days_to_order' THEN [3, 5]
    WHEN 'active_days avg_days_to_order' THEN [3, 5]
    WHEN 'active_days std_days_to_order' THEN [3, 5]
    WHEN 'avg_days_to_order inactive_days' THEN [4, 6, 11]
    WHEN 'active_days n_orders' THEN [4] END, min_orders)
GROUP BY ALL
