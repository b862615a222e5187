-- uses: source_gaps
SELECT coluna, qtd_nulls, total_linhas,
    round_even(qtd_nulls / total_linhas * 100 * 100, 0) / 100 AS percentual_nulls
FROM source_gaps
WHERE tabela = 'novo_bolsa_familia' AND qtd_nulls > 0
ORDER BY qtd_nulls DESC, coluna
LIMIT 30
