-- uses: movements_valid
SELECT id_municipio, ano, mes, sum(saldo_movimentacao)::BIGINT AS saldo_emprego,
    avg(salario_mensal) AS media_salario_mensal
FROM movements_valid
GROUP BY ALL
