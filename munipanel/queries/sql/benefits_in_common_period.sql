-- uses: benefits_monthly, common_period
SELECT dated.*
FROM (
    SELECT id_municipio, ano, mes,
        CASE WHEN ano BETWEEN 1 AND 9999 THEN make_date(ano, mes, 1) END AS data_referencia,
        quantidade_beneficiarios, valor_pago
    FROM benefits_monthly
) dated
SEMI JOIN common_period ON data_referencia BETWEEN data_inicio AND data_fim
