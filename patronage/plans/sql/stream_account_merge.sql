-- uses: merged_accounts
SELECT * FROM merged_accounts
