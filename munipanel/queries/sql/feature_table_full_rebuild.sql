-- uses: feature_table_all_months
SELECT * FROM feature_table_all_months WHERE mes = 12
