-- uses: payments_valid
SELECT nivel, id_uf, place AS id_municipio, ano, count(*) AS qtd_pagamentos,
    count(DISTINCT beneficiario_id) AS quantidade_beneficiarios, sum(valor_pago) AS valor_pago
FROM (
    SELECT 'municipio' AS nivel, left(id_municipio, 2) AS id_uf, id_municipio AS place, *
    FROM payments_valid
    UNION ALL
    SELECT 'uf', left(id_municipio, 2), NULL, * FROM payments_valid
    UNION ALL
    SELECT 'pais', NULL, NULL, * FROM payments_valid
)
GROUP BY nivel, id_uf, place, ano
