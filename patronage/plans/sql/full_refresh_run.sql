-- uses: users_enriched, churn_status, customer_segments
SELECT id, country, c.n_orders, avg_order_value, fav_category, churn_status.inactive_days,
       lifetime_status, loyalty_segment, order_value_segment,
       NULL::VARCHAR AS category_choice_segment
FROM users_enriched c JOIN churn_status USING (id) JOIN customer_segments USING (id)
