-- uses: merged_accounts
SELECT shop_users.*, n_accounts, merged.id AS survivor_id, merged.created_at AS first_created_at
FROM shop_users JOIN merged_accounts merged USING (email) WHERE n_accounts > 1
