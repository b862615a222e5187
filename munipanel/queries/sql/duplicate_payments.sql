-- uses: payments_valid
SELECT programa, beneficiario_id, ano, mes, count(*) AS qtd_pagamentos,
    count(DISTINCT id_municipio) AS qtd_municipios, sum(valor_pago) AS valor_total,
    max(valor_pago) AS maior_parcela
FROM payments_valid
GROUP BY ALL
HAVING count(*) > 1
