-- uses: payments_valid
SELECT id_municipio, ano, mes, count(DISTINCT beneficiario_id) AS quantidade_beneficiarios,
    sum(valor_pago) AS valor_pago
FROM payments_valid
GROUP BY ALL
