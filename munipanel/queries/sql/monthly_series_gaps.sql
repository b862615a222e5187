-- uses: area_keys
SELECT fonte, id_municipio, (covered + INTERVAL 1 MONTH)::DATE AS data_inicio,
    (following_month - INTERVAL 1 MONTH)::DATE AS data_fim,
    date_diff('month', covered, following_month) - 1 AS qtd_meses
FROM (
    SELECT *, lead(covered) OVER series AS following_month
    FROM area_keys
    WHERE fonte IN ('beneficios', 'caged')
    WINDOW series AS (PARTITION BY fonte, id_municipio ORDER BY covered)
)
WHERE qtd_meses > 0
