-- uses: customer_feature_values
WITH scaled AS (
    SELECT id, feature || '_scaled' AS name,
           round((value - median(value) OVER same) / coalesce(nullif(
               quantile_cont(value, 0.75) OVER same - quantile_cont(value, 0.25) OVER same, 0), 1),
               9) AS scaled
    FROM customer_feature_values WHERE orders > 1 WINDOW same AS (PARTITION BY feature)
)
SELECT * FROM scaled PIVOT (first(scaled) FOR name IN (
    'n_orders_scaled', 'avg_days_to_order_scaled', 'avg_order_items_scaled',
    'max_order_items_scaled', 'avg_item_value_scaled', 'max_item_value_scaled'))
