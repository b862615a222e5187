WITH delays AS (
    SELECT tabela, saldo_movimentacao,
        (ano_declaracao - ano) * 12 + mes_declaracao - mes AS atraso_meses,
        cume_dist() OVER (PARTITION BY tabela ORDER BY atraso_meses) AS caught
    FROM (
        SELECT 'caged_fora_prazo' AS tabela, * FROM caged_fora_prazo
        UNION ALL
        SELECT 'caged_excluida', * FROM caged_excluida
    )
    WHERE ano BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12
        AND ano_declaracao BETWEEN 1 AND 9999 AND mes_declaracao BETWEEN 1 AND 12
)
SELECT tabela, atraso_meses, count(*) AS qtd_declaracoes,
    sum(saldo_movimentacao)::BIGINT AS saldo_total, max(caught) AS fracao_acumulada
FROM delays
GROUP BY ALL
