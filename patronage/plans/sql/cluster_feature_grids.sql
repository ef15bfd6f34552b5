-- uses: cluster_members, plotted_values
WITH binned AS (
    SELECT model_name, id, cluster, segment, feature,
           list_position(IF(model_name = 'loyalty',
               ['n_orders', 'avg_days_to_order', 'std_days_to_order'],
               ['n_orders', 'avg_order_items', 'max_order_items', 'avg_item_value',
                'max_item_value']), feature) AS position,
           min(millionths) OVER same AS least_of, max(millionths) OVER same - least_of AS span,
           feature IN ('n_orders', 'avg_order_items', 'max_order_items') AS is_count,
           IF(is_count, millionths // 1000000,
              least(49, coalesce(50 * (millionths - least_of) // nullif(span, 0), 0)))::INT AS bin,
           IF(is_count, bin, (least_of + bin * span / 50) / 1e6) AS low,
           IF(is_count, bin, (least_of + (bin + 1) * span / 50) / 1e6) AS high
    FROM cluster_members JOIN plotted_values USING (id)
    WINDOW same AS (PARTITION BY model_name, feature)
)
SELECT model_name, x.feature AS feature_x, y.feature AS feature_y, x.cluster, x.segment,
       x.bin AS bin_x, y.bin AS bin_y, x.low AS x_low, x.high AS x_high, y.low AS y_low,
       y.high AS y_high, count(*) AS n_customers
FROM binned x JOIN binned y USING (model_name, id)
WHERE x.position < y.position AND (x.feature, y.feature) != ('avg_order_items', 'max_order_items')
GROUP BY ALL
