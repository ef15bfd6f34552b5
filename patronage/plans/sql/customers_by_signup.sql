-- uses: merged_accounts
SELECT row_number() OVER (ORDER BY created_at, id) AS row_no, id, created_at FROM merged_accounts
