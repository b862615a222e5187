-- uses: source_gaps, source_cells
WITH readable AS (
    SELECT tabela, coluna, count(*) AS cells
    FROM source_cells
    WHERE CASE WHEN coluna IN ('valor_parcela', 'pib', 'gini_pib')
        THEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        ELSE regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND TRY_CAST(cell AS BIGINT) IS NOT NULL END
    GROUP BY ALL
)
SELECT tabela, coluna, total_linhas, qtd_nulls, qtd_vazios,
    total_linhas - qtd_ausentes - coalesce(cells, 0) AS qtd_ilegiveis,
    coalesce(cells, 0) AS qtd_legiveis
FROM source_gaps
LEFT JOIN readable USING (tabela, coluna)
WHERE tabela IN ('bolsa_familia_antigo', 'pib', 'gini')
    AND regexp_full_match(coluna, 'ano.*|mes.*|valor_parcela|pib|id_uf|gini_pib')
