-- uses: payments_valid
SELECT
    id_municipio, ano, mes,
    count(DISTINCT person) FILTER (programa = 'bolsa_familia_antigo') AS beneficiarios_antigo,
    count(DISTINCT person) FILTER (programa = 'novo_bolsa_familia') AS beneficiarios_novo,
    count(DISTINCT person) FILTER (programa = 'bpc') AS beneficiarios_bpc,
    sum(valor_pago) FILTER (programa = 'bolsa_familia_antigo') AS valor_antigo,
    sum(valor_pago) FILTER (programa = 'novo_bolsa_familia') AS valor_novo,
    sum(valor_pago) FILTER (programa = 'bpc') AS valor_bpc,
    count(DISTINCT person) FILTER (programmes > 1) AS beneficiarios_multiplos,
    count(DISTINCT person) AS quantidade_beneficiarios
FROM (
    SELECT *, beneficiario_id AS person, count(DISTINCT programa) OVER same_person AS programmes
    FROM payments_valid
    WINDOW same_person AS (PARTITION BY id_municipio, ano, mes, beneficiario_id)
)
GROUP BY ALL
