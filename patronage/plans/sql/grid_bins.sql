-- uses: plotted_values
SELECT id, lifetime_status, feature,
       least(49, coalesce(50 * (millionths - min(millionths) OVER same)
             // nullif(max(millionths) OVER same - min(millionths) OVER same, 0), 0))::INT AS bin
FROM plotted_values WINDOW same AS (PARTITION BY feature)
