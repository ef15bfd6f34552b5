-- uses: churn_status
SELECT * FROM churn_status WHERE n_orders > 0
