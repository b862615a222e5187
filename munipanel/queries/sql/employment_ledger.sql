-- Counts and balances of the three employment sources, per municipality and month.
SELECT id_municipio, ano, mes,
    count(*) FILTER (book <> 'cancelled') AS qtd_movimentos,
    count(*) FILTER (book = 'cancelled') AS qtd_exclusoes,
    coalesce(sum(saldo_movimentacao) FILTER (book = 'on time'), 0)::BIGINT AS saldo_no_prazo,
    coalesce(sum(saldo_movimentacao) FILTER (book = 'late'), 0)::BIGINT AS saldo_fora_prazo,
    coalesce(sum(saldo_movimentacao) FILTER (book = 'cancelled'), 0)::BIGINT AS saldo_excluido,
    saldo_no_prazo + saldo_fora_prazo - saldo_excluido AS saldo_ajustado
FROM (
    SELECT 'on time' AS book, * FROM caged
    UNION ALL BY NAME
    SELECT 'late' AS book, * FROM caged_fora_prazo
    UNION ALL BY NAME
    SELECT 'cancelled' AS book, * FROM caged_excluida
)
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12
GROUP BY id_municipio, ano, mes
