-- Nulls and blanks in each column of the nine feature sources.
-- uses: source_sizes, source_columns, source_cells
SELECT tabela, coluna, total_linhas, total_linhas - count(cell) AS qtd_nulls,
    count(*) FILTER (is_blank) AS qtd_vazios,
    total_linhas - count(*) FILTER (NOT is_blank) AS qtd_ausentes
FROM source_sizes
JOIN source_columns USING (tabela)
LEFT JOIN source_cells USING (tabela, coluna)
WHERE tabela NOT IN ('caged_fora_prazo', 'caged_excluida')
GROUP BY tabela, coluna, total_linhas
