-- uses: monthly_verdicts, order_gaps
WITH returned AS (
    SELECT DISTINCT email, true AS came_back FROM order_gaps
    WHERE created_at >= TIMESTAMP '2024-01-01'
      AND created_at < TIMESTAMP '2024-01-01' + INTERVAL 365 DAY
)
SELECT ['1', '2', '3-4', '3-4', '5+'][least(n_orders, 5)] AS order_band,
       IF(churned, 'Churned', 'Active') AS lifetime_status, count(*) AS n_customers,
       count(came_back) AS n_came_back, count(came_back) / count(*) AS comeback_rate
FROM monthly_verdicts LEFT JOIN returned USING (email)
WHERE as_of = TIMESTAMP '2024-01-01' GROUP BY ALL
