-- uses: benefits_monthly, employment_monthly, population_anchored, economy_annual, education_annual
WITH annual AS (
    SELECT * EXCLUDE (mes) FROM population_anchored
    UNION ALL BY NAME
    SELECT * FROM economy_annual
    UNION ALL BY NAME
    SELECT * FROM education_annual
),
monthly AS (
    SELECT id_municipio, ano, mes, make_date(ano, mes, 1) AS data_referencia,
        quantidade_beneficiarios, valor_pago, saldo_emprego, media_salario_mensal
    FROM benefits_monthly
    NATURAL JOIN employment_monthly
    WHERE ano BETWEEN 1 AND 9999
)
SELECT
    m.*,
    arg_max(pib_per_capita, a.ano) AS pib_per_capita,
    arg_max(indice_gini, a.ano) AS indice_gini,
    arg_max(populacao, a.ano) AS populacao,
    max(quantidade_beneficiarios) * 1000 / nullif(arg_max(populacao, a.ano), 0)
        AS beneficiarios_por_1000_habitantes,
    arg_max(proficiencia_media, a.ano) AS proficiencia_media,
    arg_max(taxa_alfabetizacao, a.ano) AS taxa_alfabetizacao
FROM monthly m
LEFT JOIN annual a ON a.id_municipio = m.id_municipio AND a.ano <= m.ano
GROUP BY ALL
