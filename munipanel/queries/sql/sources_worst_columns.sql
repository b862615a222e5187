-- uses: source_gaps
SELECT tabela, coluna, qtd_ausentes, total_linhas,
    round_even(qtd_ausentes / nullif(total_linhas, 0) * 100 * 100, 0) / 100 AS percentual_ausentes
FROM source_gaps
ORDER BY qtd_ausentes / nullif(total_linhas, 0) DESC NULLS LAST, qtd_ausentes DESC, tabela, coluna
LIMIT 30
