-- uses: grid_bins
SELECT x.feature AS feature_x, y.feature AS feature_y, x.lifetime_status, x.bin AS bin_x,
       y.bin AS bin_y, count(*) AS n_customers
FROM grid_bins x JOIN grid_bins y USING (id)
WHERE (x.feature, y.feature) IN (
    ('avg_days_to_order', 'inactive_days'), ('avg_days_to_order', 'std_days_to_order'),
    ('active_days', 'n_orders'), ('n_orders', 'avg_days_to_order'))
GROUP BY ALL
