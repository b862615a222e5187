-- uses: benefits_monthly, population_anchored
SELECT b.*, p.populacao,
    b.quantidade_beneficiarios * 1000 / nullif(p.populacao, 0) AS beneficiarios_por_1000_habitantes
FROM benefits_monthly b
LEFT JOIN population_anchored p USING (id_municipio, ano)
