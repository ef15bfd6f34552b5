-- uses: order_gaps
-- The churn rule applied afresh at each month start to the orders placed before it.
SELECT as_of, email, count(*) AS n_orders,
       date_sub('day', max(created_at), as_of) > least(365,
           round(avg(days_to_order)) + 2 * round(round(coalesce(stddev_samp(days_to_order), 0), 10))
       ) AS churned
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) months(as_of)
JOIN order_gaps ON created_at < as_of
GROUP BY as_of, email
