-- uses: payments_typed
WITH delays AS (
    SELECT programa, amount, (booked_year - ano) * 12 + booked_month - mes AS atraso_meses
    FROM payments_typed
    WHERE ano_referencia IS NOT NULL AND mes_referencia IS NOT NULL AND competencia IS NOT NULL
        AND ano BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12
)
SELECT programa, atraso_meses, count(*) AS qtd_pagamentos, sum(amount) AS valor_total,
    max(caught) AS fracao_acumulada
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY programa ORDER BY atraso_meses) AS caught FROM delays
)
GROUP BY ALL
