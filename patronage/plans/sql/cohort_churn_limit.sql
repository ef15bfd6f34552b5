-- uses: users_enriched
SELECT count(*) AS n_customers, avg(avg_days_to_order) AS mean_days,
       stddev_samp(avg_days_to_order) AS std_days, mean_days + 2 * std_days AS churn_limit
FROM users_enriched WHERE n_orders >= 5
