-- uses: movements_valid
SELECT
    left(id_municipio, 2) AS id_uf,
    nullif(regexp_extract(cnae_2_secao, '(?s)[^\s\v\x85\pZ](.*[^\s\v\x85\pZ])?'), '')
        AS cnae_2_secao,
    ano,
    count(*) FILTER (saldo_movimentacao = 1) AS qtd_admissoes,
    count(*) FILTER (saldo_movimentacao = -1) AS qtd_desligamentos,
    sum(saldo_movimentacao)::BIGINT AS saldo_emprego,
    avg(salario_mensal) FILTER (saldo_movimentacao = 1) AS salario_admissao,
    avg(salario_mensal) FILTER (saldo_movimentacao = -1) AS salario_desligamento
FROM movements_valid
GROUP BY 1, 2, 3
