-- Cleaning leaves blank codes, and the nulls of a column that has no value at all.
-- uses: feature_table_full_rebuild
SELECT coluna, count(is_row) AS total_linhas, count(is_row) - count(cell) AS qtd_nulls,
    count(*) FILTER (regexp_full_match(cell, '[\s\v\x85\pZ]*')) AS qtd_vazios,
    qtd_nulls + qtd_vazios AS qtd_ausentes,
    CASE WHEN count(cell) = 0 THEN qtd_nulls ELSE qtd_vazios END AS qtd_ausentes_limpa
FROM (
    SELECT TRUE AS is_row, COLUMNS(*)::VARCHAR FROM feature_table_full_rebuild
    UNION ALL BY NAME
    SELECT NULL AS is_row
) UNPIVOT INCLUDE NULLS (cell FOR coluna IN (COLUMNS(* EXCLUDE (is_row))))
GROUP BY coluna
