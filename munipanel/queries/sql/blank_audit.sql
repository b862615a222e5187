-- uses: source_gaps
SELECT coluna, qtd_vazios, total_linhas,
    round_even(qtd_vazios / total_linhas * 100 * 100, 0) / 100 AS percentual_vazios
FROM source_gaps
WHERE tabela = 'bolsa_familia_antigo' AND qtd_vazios > 0
ORDER BY qtd_vazios DESC, coluna
LIMIT 30
