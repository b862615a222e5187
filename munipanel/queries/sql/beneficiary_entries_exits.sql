-- uses: payments_dated
WITH active AS (
    SELECT DISTINCT id_municipio, beneficiario_id, ano, mes, paid_for FROM payments_dated
),
compared AS (
    SELECT a.id_municipio, a.ano, a.mes, a.beneficiario_id,
        bool_or(date_diff('month', a.paid_for, b.paid_for) = -1) AS last_month,
        bool_or(date_diff('month', a.paid_for, b.paid_for) = 1) AS next_month,
        bool_or(b.paid_for < a.paid_for) AS ever_before
    FROM active a
    JOIN active b USING (id_municipio, beneficiario_id)
    GROUP BY ALL
)
SELECT id_municipio, ano, mes, count(*) AS quantidade_beneficiarios,
    count(*) FILTER (last_month) AS qtd_mantidos,
    count(*) FILTER (NOT ever_before) AS qtd_novos,
    count(*) FILTER (ever_before AND NOT last_month) AS qtd_retornos,
    count(*) FILTER (NOT next_month) AS qtd_saidas
FROM compared
GROUP BY ALL
