-- uses: users_enriched
WITH clocked AS (
    SELECT id, n_orders, last_order_timestamp, avg_days_to_order, std_days_to_order,
           date_sub('day', last_order_timestamp, max(last_order_timestamp) OVER ())::INT
               AS inactive_days
    FROM users_enriched
)
SELECT *, CASE WHEN n_orders = 0 THEN 'Inactive'
               WHEN inactive_days > 365 THEN 'Churned'
               WHEN inactive_days > avg_days_to_order + 2 * std_days_to_order THEN 'Churned'
               ELSE 'Active' END AS lifetime_status
FROM clocked
