-- uses: payments_dated
WITH active AS (
    SELECT beneficiario_id, paid_for, sum(valor_pago) AS amount FROM payments_dated GROUP BY ALL
),
starts AS (
    SELECT a.beneficiario_id, a.paid_for AS data_inicio
    FROM active a
    ANTI JOIN active b
        ON a.beneficiario_id = b.beneficiario_id AND a.paid_for = b.paid_for + INTERVAL 1 MONTH
)
SELECT a.beneficiario_id, data_inicio, max(paid_for) AS data_fim, count(*) AS qtd_meses,
    sum(amount) AS valor_pago
FROM active a
ASOF JOIN starts s ON a.beneficiario_id = s.beneficiario_id AND paid_for >= data_inicio
GROUP BY ALL
