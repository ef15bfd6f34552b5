-- uses: merged_accounts, order_gaps
WITH members AS (
    SELECT email, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM merged_accounts
)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INT AS month_offset,
       cohort_size, count(DISTINCT email) AS n_buyers, count(*) AS n_orders,
       sum(order_value) AS revenue, n_buyers / cohort_size AS retention
FROM members JOIN order_gaps USING (email) GROUP BY cohort_month, month_offset, cohort_size
