-- uses: customer_category_spend, merged_accounts
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY email ORDER BY n_items DESC, category NULLS LAST)
               AS by_count,
           row_number() OVER (PARTITION BY email
                              ORDER BY spend DESC NULLS FIRST, category NULLS LAST)
               AS by_spend
    FROM customer_category_spend
)
SELECT id, bought.category AS most_bought, bought.n_items AS most_bought_items,
       spent.category AS most_spent, spent.spend AS most_spent_amount,
       count(*) OVER () AS n_mismatched
FROM ranked bought JOIN ranked spent USING (email) JOIN merged_accounts USING (email)
WHERE bought.by_count = 1 AND spent.by_spend = 1 AND bought.category != spent.category
