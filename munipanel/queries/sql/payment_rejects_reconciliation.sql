-- uses: payments_typed
SELECT
    programa,
    CASE WHEN is_valid THEN 'valido'
        WHEN id_municipio IS NULL THEN 'sem_municipio'
        WHEN ano IS NULL THEN 'sem_ano'
        WHEN beneficiario_id IS NULL THEN 'sem_identidade'
        ELSE 'mes_invalido' END AS motivo,
    count(*) AS qtd_linhas, sum(amount) AS valor_total
FROM payments_typed
GROUP BY ALL
