-- uses: area_keys
SELECT id_municipio, ano,
    bool_or(fonte = 'beneficios' AND mes = 12) AS tem_beneficios,
    bool_or(fonte = 'caged' AND mes = 12) AS tem_emprego,
    bool_or(fonte = 'populacao') AS tem_populacao,
    bool_or(fonte = 'pib') AS tem_economia,
    bool_or(fonte = 'educacao') AS tem_educacao,
    count(*) FILTER (mes = 12) = 5 AS incluido
FROM area_keys
GROUP BY ALL
