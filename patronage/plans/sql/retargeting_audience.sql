-- uses: purchases, merged_accounts, users_enriched, churn_status, customer_segments
WITH spent AS (
    SELECT email, coalesce(sum(price), 0)::DOUBLE AS spend FROM purchases GROUP BY email
), seen AS (
    SELECT email, max(shop_events.created_at) AS last_seen_at
    FROM shop_events JOIN shop_users ON shop_users.id = user_id GROUP BY email
)
SELECT id, email, loyalty_segment, order_value_segment, fav_category, flagged.inactive_days, spend,
       last_seen_at, (last_seen_at > flagged.last_order_timestamp) IS TRUE AS seen_since_order,
       row_number() OVER (PARTITION BY loyalty_segment ORDER BY spend DESC, id) AS spend_rank
FROM churn_status flagged JOIN customer_segments USING (id) JOIN users_enriched USING (id)
JOIN merged_accounts USING (id) JOIN spent USING (email) LEFT JOIN seen USING (email)
WHERE lifetime_status = 'Churned' AND flagged.n_orders > 1
