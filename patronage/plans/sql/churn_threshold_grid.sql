-- uses: churn_status
WITH fired AS (
    SELECT sigmas, global_limit, id, inactive_days > global_limit AS shared,
           coalesce(inactive_days > avg_days_to_order + sigmas * std_days_to_order, false) AS own
    FROM (SELECT * FROM unnest([1, 2, 3]) s(sigmas), unnest([180, 365, 730]) g(global_limit))
    LEFT JOIN churn_status ON n_orders > 0
)
SELECT sigmas, global_limit, count(id) AS n_buyers,
       count(*) FILTER (own AND NOT shared) AS n_personal_only,
       count(*) FILTER (shared AND NOT own) AS n_global_only,
       count(*) FILTER (own AND shared) AS n_both, count(*) FILTER (own OR shared) AS n_churned
FROM fired GROUP BY ALL
