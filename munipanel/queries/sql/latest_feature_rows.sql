-- uses: feature_table_full_rebuild
SELECT * FROM feature_table_full_rebuild ORDER BY data_referencia DESC, id_municipio LIMIT 5
