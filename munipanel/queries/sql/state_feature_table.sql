-- uses: feature_table_all_months
SELECT
    left(id_municipio, 2) AS id_uf, ano, mes, count(*) AS qtd_municipios,
    sum(quantidade_beneficiarios)::BIGINT AS quantidade_beneficiarios,
    sum(valor_pago) AS valor_pago, sum(saldo_emprego)::BIGINT AS saldo_emprego,
    sum(populacao) AS populacao,
    sum(pib_per_capita * weight) / sum(weight) FILTER (pib_per_capita IS NOT NULL)
        AS pib_per_capita,
    sum(beneficiarios_por_1000_habitantes * weight)
        / sum(weight) FILTER (beneficiarios_por_1000_habitantes IS NOT NULL)
        AS beneficiarios_por_1000_habitantes,
    sum(proficiencia_media * weight) / sum(weight) FILTER (proficiencia_media IS NOT NULL)
        AS proficiencia_media
FROM (SELECT *, CASE WHEN populacao > 0 THEN populacao END AS weight FROM feature_table_all_months)
GROUP BY ALL
