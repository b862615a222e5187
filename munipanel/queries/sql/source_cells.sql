-- Every non-null value of the nine feature sources, as text.
-- uses: payments_as_text
SELECT *, regexp_full_match(cell, '[\s\v\x85\pZ]*') AS is_blank
FROM (
    SELECT programa AS tabela, * EXCLUDE (programa) FROM payments_as_text
    UNION ALL BY NAME SELECT 'caged' AS tabela, COLUMNS(*)::VARCHAR FROM caged
    UNION ALL BY NAME SELECT 'pib' AS tabela, COLUMNS(*)::VARCHAR FROM pib
    UNION ALL BY NAME SELECT 'gini' AS tabela, COLUMNS(*)::VARCHAR FROM gini
    UNION ALL BY NAME SELECT 'populacao' AS tabela, COLUMNS(*)::VARCHAR FROM populacao
    UNION ALL BY NAME SELECT 'proficiencia' AS tabela, COLUMNS(*)::VARCHAR FROM proficiencia
    UNION ALL BY NAME
    SELECT 'uf_taxa_alfabetizacao' AS tabela, COLUMNS(*)::VARCHAR FROM uf_taxa_alfabetizacao
) UNPIVOT (cell FOR coluna IN (COLUMNS(* EXCLUDE (tabela))))
