-- uses: customer_feature_values
WITH wanted AS (
    SELECT *, unnest(split(
        'age created_at first_order_timestamp last_order_timestamp days_to_activation active_days '
        || 'inactive_days avg_days_to_order std_days_to_order n_orders avg_order_items '
        || 'max_order_items avg_item_value max_item_value avg_order_value max_order_value '
        || 'n_categories fav_cat_purchases fav_cat_avg_item_value fav_cat_freq_strength '
        || 'fav_cat_spending_strength', ' ')) AS feature
    FROM (VALUES ('all', 0), ('repeat', 2), ('frequent', 5)) cohorts(cohort, min_orders)
)
SELECT cohort, wanted.feature, count(value) AS n_values, avg(value) AS mean,
       round(stddev_samp(value), 9) AS std, min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
       median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM wanted
LEFT JOIN customer_feature_values v ON v.feature = wanted.feature AND orders >= min_orders
GROUP BY ALL
