-- uses: customer_segments, churn_status, users_enriched
WITH labelled AS (
    SELECT loyalty_segment, order_value_segment, lifetime_status = 'Churned' AS churned,
           coalesce(users_enriched.n_orders * avg_order_value, 0) AS spend
    FROM users_enriched JOIN customer_segments USING (id) JOIN churn_status USING (id)
)
SELECT loyalty_segment, order_value_segment, count(*) AS n_customers,
       count(*) FILTER (churned) AS n_churned, avg(churned::INT) AS churn_rate,
       sum(spend) AS total_spend, coalesce(sum(spend) FILTER (churned), 0) AS churned_spend
FROM labelled GROUP BY ALL
