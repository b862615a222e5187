-- uses: employment_ledger
SELECT * EXCLUDE (qtd_movimentos, qtd_exclusoes),
    (sum(saldo_ajustado) OVER so_far)::BIGINT AS saldo_acumulado
FROM employment_ledger
WINDOW so_far AS (PARTITION BY id_municipio ORDER BY ano, mes)
