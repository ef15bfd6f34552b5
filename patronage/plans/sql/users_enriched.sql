-- uses: merged_accounts, purchases, order_gaps, customer_category_spend
WITH rhythm AS (
    SELECT email, count(*) AS n, min(created_at) AS first_at, max(created_at) AS last_at,
           avg(days_to_order) AS gap_mean, stddev_samp(days_to_order) AS gap_std,
           sum(n_order_items) AS items, max(n_order_items) AS most_items,
           avg(order_value) AS value_mean, max(order_value) AS value_max
    FROM order_gaps GROUP BY email
), prices AS (
    SELECT email, sum(price * 100)::BIGINT / nullif(100 * count(price), 0) AS price_mean,
           max(price)::DOUBLE AS price_max
    FROM purchases GROUP BY email
), favourite AS (
    SELECT *, count(category) OVER (PARTITION BY email) AS breadth,
           CASE breadth WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE 0 END AS baseline
    FROM customer_category_spend
    QUALIFY row_number() OVER (
        PARTITION BY email ORDER BY spend DESC NULLS FIRST, category NULLS LAST) = 1
)
SELECT id, age, gender, country, city, traffic_source, created_at,
       first_at AS first_order_timestamp, last_at AS last_order_timestamp,
       date_sub('day', created_at, first_at)::INT AS days_to_activation,
       date_sub('day', first_at, last_at)::INT AS active_days,
       date_sub('day', last_at, TIMESTAMP '2025-01-01')::INT AS inactive_days,
       round(gap_mean)::INT AS avg_days_to_order,
       IF(n > 0, round(round(coalesce(gap_std, 0), 10)), NULL)::INT AS std_days_to_order,
       coalesce(n, 0)::INT AS n_orders,
       round(items / n)::INT AS avg_order_items, most_items AS max_order_items,
       price_mean AS avg_item_value, price_max AS max_item_value,
       value_mean AS avg_order_value, value_max AS max_order_value,
       breadth::INT AS n_categories, category AS fav_category,
       n_items::DOUBLE AS fav_cat_purchases, favourite.avg_item_value AS fav_cat_avg_item_value,
       round(n_items / items - baseline, 9) AS fav_cat_freq_strength,
       round(spend / nullif(n * value_mean, 0) - baseline, 9) AS fav_cat_spending_strength
FROM merged_accounts
LEFT JOIN rhythm USING (email) LEFT JOIN prices USING (email) LEFT JOIN favourite USING (email)
