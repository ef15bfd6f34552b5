-- uses: customer_feature_values, churn_status
-- Repeat buyers' features in whole millionths, with the absence counted to the latest order.
SELECT id, orders, lifetime_status, feature,
       (IF(feature = 'inactive_days', inactive_days, value)::VARCHAR::DECIMAL(24, 6)
        * 1000000)::BIGINT AS millionths
FROM customer_feature_values JOIN churn_status USING (id)
WHERE orders > 1 AND value IS NOT NULL
