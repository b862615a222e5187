-- uses: payments_dated
SELECT beneficiario_id, first(id_municipio ORDER BY paid_for DESC, id_municipio) AS id_municipio,
    min(paid_for) AS primeiro_mes, max(paid_for) AS ultimo_mes,
    count(DISTINCT paid_for) AS qtd_meses, sum(valor_pago) AS valor_pago
FROM payments_dated
GROUP BY beneficiario_id
