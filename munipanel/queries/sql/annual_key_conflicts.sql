-- uses: product_figures, gini_figures
SELECT tabela, codigo, ano, count(*) AS qtd_linhas, count(DISTINCT figure) AS qtd_valores,
    min(figure) AS minimo, max(figure) AS maximo
FROM (
    SELECT 'populacao' AS tabela, id_municipio AS codigo, ano, populacao AS figure FROM populacao
    UNION ALL SELECT 'pib', * FROM product_figures
    UNION ALL SELECT 'gini', * FROM gini_figures
    UNION ALL
    SELECT 'uf_taxa_alfabetizacao', sigla_uf, ano, taxa_alfabetizacao FROM uf_taxa_alfabetizacao
)
WHERE codigo IS NOT NULL AND ano IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
