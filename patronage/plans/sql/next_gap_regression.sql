-- uses: order_gaps
WITH examples AS (
    SELECT (max_by(order_id, order_no) % 5 + 5) % 5 AS own_fold,
           list(days_to_order::DOUBLE ORDER BY order_no) AS gaps,
           gaps[-1] AS y, gaps[-2] AS a, list_avg(gaps[2:-2]) AS b
    FROM order_gaps GROUP BY email HAVING count(*) >= 3
), fits AS (
    SELECT fold, count(y) AS n_train,
           nullif(round(var_pop(a) * var_pop(b) - covar_pop(a, b) ** 2, 4), 0) AS determinant,
           (var_pop(b) * covar_pop(a, y) - covar_pop(a, b) * covar_pop(b, y)) / determinant
               AS coef_previous,
           (var_pop(a) * covar_pop(b, y) - covar_pop(a, b) * covar_pop(a, y)) / determinant
               AS coef_mean,
           avg(y) - coef_previous * avg(a) - coef_mean * avg(b) AS intercept
    FROM range(5) folds(fold) LEFT JOIN examples ON own_fold != fold GROUP BY fold
)
SELECT fold::INT AS fold, n_train, count(y) AS n_test, intercept, coef_previous, coef_mean,
       avg((y - intercept - coef_previous * a - coef_mean * b) ** 2) AS mse,
       1 - mse / nullif(var_pop(y), 0) AS r2
FROM fits LEFT JOIN examples ON own_fold = fold
GROUP BY fold, n_train, intercept, coef_previous, coef_mean
