-- uses: payments_valid
WITH before AS (
    SELECT beneficiario_id, sum(valor_pago) AS valor_antigo FROM payments_valid
    WHERE programa = 'bolsa_familia_antigo' AND ano = 2021 AND mes = 10 GROUP BY ALL
),
after AS (
    SELECT beneficiario_id, sum(valor_pago) AS valor_novo FROM payments_valid
    WHERE programa = 'novo_bolsa_familia' AND ano = 2021 AND mes = 11 GROUP BY ALL
)
SELECT
    beneficiario_id,
    CASE WHEN after.beneficiario_id IS NULL THEN 'saiu'
        WHEN before.beneficiario_id IS NULL THEN 'entrou' ELSE 'mantido' END AS situacao,
    valor_antigo, valor_novo
FROM before
FULL JOIN after USING (beneficiario_id)
