-- uses: benefits_monthly, employment_monthly, population_anchored, economy_annual, education_annual
SELECT
    id_municipio, ano, mes, make_date(ano, mes, 1) AS data_referencia,
    quantidade_beneficiarios, valor_pago, saldo_emprego, media_salario_mensal,
    pib_per_capita, indice_gini, populacao,
    quantidade_beneficiarios * 1000 / nullif(populacao, 0) AS beneficiarios_por_1000_habitantes,
    proficiencia_media, taxa_alfabetizacao, TIMESTAMP '2025-01-15 12:00:00' AS atualizado_em
FROM benefits_monthly
NATURAL JOIN employment_monthly
NATURAL JOIN (SELECT * EXCLUDE (mes) FROM population_anchored)
NATURAL JOIN economy_annual
NATURAL JOIN education_annual
WHERE ano BETWEEN 1 AND 9999
