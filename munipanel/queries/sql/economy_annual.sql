-- uses: gdp_per_capita, gini_figures
SELECT *,
    (SELECT max(gini_pib) FROM gini_figures g WHERE id_uf = left(id_municipio, 2) AND g.ano = y.ano)
        AS indice_gini
FROM (
    SELECT id_municipio, ano, max(pib_per_capita) AS pib_per_capita FROM gdp_per_capita GROUP BY ALL
) y
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL
