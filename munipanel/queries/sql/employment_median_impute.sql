-- uses: movements_valid
SELECT id_municipio, ano, mes, saldo_movimentacao,
    coalesce(salario_mensal, (SELECT quantile_disc(salario_mensal, 0.5) FROM caged))
        AS salario_mensal,
    coalesce(idade, (SELECT quantile_disc(idade, 0.5) FROM caged)) AS idade,
    coalesce(horas_contratuais, (SELECT quantile_disc(horas_contratuais, 0.5) FROM caged))
        AS horas_contratuais
FROM movements_valid
