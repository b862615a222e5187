-- uses: source_gaps
SELECT coluna, qtd_ausentes, total_linhas,
    round_even(qtd_ausentes / nullif(total_linhas, 0) * 100 * 100, 0) / 100 AS percentual_ausentes
FROM source_gaps
WHERE tabela = 'novo_bolsa_familia'
ORDER BY qtd_ausentes DESC, coluna
LIMIT 30
