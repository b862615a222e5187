-- uses: product_figures
SELECT *, pib / nullif(populacao, 0) AS pib_per_capita
FROM product_figures
LEFT JOIN populacao USING (id_municipio, ano)
