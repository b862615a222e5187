-- uses: product_figures, gini_figures
WITH products AS (
    SELECT id_municipio, left(id_municipio, 2) AS id_uf, ano, max(pib) AS pib
    FROM product_figures
    WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND isfinite(pib) AND pib > 0
    GROUP BY ALL
),
differences AS (
    SELECT id_uf, ano, sum(abs(a.pib - b.pib)) / 2 AS spread
    FROM products a
    JOIN products b USING (id_uf, ano)
    GROUP BY ALL
),
published AS (SELECT id_uf, ano, max(gini_pib) AS indice_gini FROM gini_figures GROUP BY ALL)
SELECT id_uf, ano, count(*) AS qtd_municipios, spread / (count(*) * sum(pib)) AS gini_calculado,
    indice_gini
FROM products
JOIN differences USING (id_uf, ano)
LEFT JOIN published USING (id_uf, ano)
GROUP BY id_uf, ano, spread, indice_gini
