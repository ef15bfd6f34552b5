-- uses: churn_status
SELECT ['never', 'one_off', 'repeat'][least(n_orders, 2) + 1] AS tier, lifetime_status,
       count(*) AS n_customers, count(*) / sum(count(*)) OVER (PARTITION BY tier) AS share
FROM churn_status GROUP BY tier, lifetime_status
