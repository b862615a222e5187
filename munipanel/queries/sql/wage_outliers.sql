-- uses: movements_valid
SELECT id_municipio, ano, mes, cnae_2_secao, salario_mensal,
    quantile_disc(salario_mensal, 0.25) OVER peers AS quartil_1,
    quantile_disc(salario_mensal, 0.75) OVER peers AS quartil_3
FROM movements_valid
WHERE isfinite(salario_mensal)
WINDOW peers AS (PARTITION BY ano, cnae_2_secao)
QUALIFY salario_mensal < quartil_1 - 3 * (quartil_3 - quartil_1)
    OR salario_mensal > quartil_3 + 3 * (quartil_3 - quartil_1)
