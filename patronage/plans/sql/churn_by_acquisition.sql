-- uses: users_enriched, churn_status
SELECT country, traffic_source, count(*) AS n_customers,
       count(*) FILTER (lifetime_status = 'Active') AS n_active,
       count(*) FILTER (lifetime_status = 'Churned') AS n_churned,
       count(*) FILTER (lifetime_status = 'Inactive') AS n_inactive,
       n_churned / nullif(n_active + n_churned, 0) AS churn_rate,
       median(days_to_activation::DOUBLE) AS median_days_to_activation
FROM users_enriched JOIN churn_status USING (id) GROUP BY country, traffic_source
