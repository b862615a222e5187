-- uses: payments_typed
SELECT programa, competencia, coluna,
    count(*) FILTER (cell IS NULL OR regexp_full_match(cell, '[\s\v\x85\pZ]*')) AS qtd_ausentes,
    count(*) AS total_linhas, qtd_ausentes / total_linhas * 100 AS percentual_ausentes
FROM payments_typed UNPIVOT INCLUDE NULLS (
    cell FOR coluna IN (
        id_municipio, ano_referencia, mes_referencia, ano_competencia, mes_competencia,
        cpf_favorecido, nis_favorecido, valor_parcela, sigla_uf, nome_favorecido
    )
)
GROUP BY programa, competencia, coluna
