-- uses: source_sizes, source_columns
SELECT categoria, tabela, total_linhas, count(*) AS total_colunas,
    count(*) FILTER (is_text) AS colunas_texto, total_linhas = 0 AS vazia
FROM source_sizes
JOIN source_columns USING (tabela)
GROUP BY ALL
