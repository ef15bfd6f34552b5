-- uses: users_enriched
WITH ranked AS (
    SELECT avg_days_to_order + 2 * std_days_to_order AS churn_limit, count(*) AS n_customers,
           (row_number() OVER (ORDER BY n_customers DESC, churn_limit))::INT AS frequency_rank
    FROM users_enriched WHERE n_orders > 1 GROUP BY churn_limit
)
(SELECT 'head' AS list_end, * FROM ranked ORDER BY frequency_rank LIMIT 10)
UNION ALL
(SELECT 'tail', * FROM ranked ORDER BY frequency_rank DESC LIMIT 10)
