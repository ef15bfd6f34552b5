-- uses: monthly_verdicts
SELECT month::DATE AS as_of, count(*) FILTER (NOT this.churned) AS n_active,
       count(*) FILTER (this.churned) AS n_churned,
       count(*) FILTER (this.churned AND earlier.churned IS NOT TRUE) AS n_newly_churned,
       count(*) FILTER (NOT this.churned AND earlier.churned) AS n_reactivated,
       count(this.email) - count(earlier.email) AS n_new_buyers
FROM generate_series(TIMESTAMP '2020-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) months(month)
LEFT JOIN monthly_verdicts this ON this.as_of = month
LEFT JOIN monthly_verdicts earlier
    ON earlier.email = this.email AND earlier.as_of = month - INTERVAL 1 MONTH
GROUP BY month
