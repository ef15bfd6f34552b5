-- uses: schema_profile
SELECT DISTINCT table_name, n_rows FROM schema_profile
