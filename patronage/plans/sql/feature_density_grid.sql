-- uses: plotted_values
WITH binned AS (
    SELECT id, feature,
           min(millionths) OVER same AS least_of, max(millionths) OVER same - least_of AS span,
           feature IN ('n_orders', 'avg_order_items', 'max_order_items', 'n_categories',
                       'fav_cat_purchases') AS is_count,
           IF(is_count, millionths // 1000000,
              least(49, coalesce(50 * (millionths - least_of) // nullif(span, 0), 0)))::INT AS bin,
           IF(is_count, bin, (least_of + bin * span / 50) / 1e6) AS low,
           IF(is_count, bin, (least_of + (bin + 1) * span / 50) / 1e6) AS high
    FROM plotted_values WINDOW same AS (PARTITION BY feature)
)
SELECT x.feature AS feature_x, y.feature AS feature_y,
       x.bin AS bin_x, y.bin AS bin_y, x.low AS x_low, x.high AS x_high, y.low AS y_low,
       y.high AS y_high, count(*) AS n_customers
FROM binned x JOIN binned y USING (id)
WHERE list_contains(CASE x.feature
    WHEN 'n_orders' THEN ['avg_days_to_order', 'std_days_to_order', 'avg_order_items',
                          'max_order_items', 'avg_item_value', 'max_item_value',
                          'fav_cat_purchases']
    WHEN 'active_days' THEN ['inactive_days', 'avg_days_to_order', 'std_days_to_order']
    WHEN 'avg_days_to_order' THEN ['std_days_to_order']
    WHEN 'avg_order_items' THEN ['avg_item_value']
    WHEN 'max_order_items' THEN ['max_item_value']
    WHEN 'n_categories' THEN ['fav_cat_purchases', 'fav_cat_freq_strength',
                              'fav_cat_spending_strength'] END, y.feature)
GROUP BY ALL
