-- uses: payments_valid, feature_table_full_rebuild
SELECT
    p.* EXCLUDE (latest),
    f.data_referencia AS data_indicadores,
    f.saldo_emprego, f.media_salario_mensal, f.pib_per_capita, f.indice_gini, f.populacao,
    f.beneficiarios_por_1000_habitantes, f.proficiencia_media, f.taxa_alfabetizacao
FROM (
    SELECT
        *,
        (
            SELECT max(data_referencia)
            FROM feature_table_full_rebuild e
            WHERE e.id_municipio = v.id_municipio
                AND (e.ano < v.ano OR e.ano = v.ano AND e.mes < v.mes)
        ) AS latest
    FROM payments_valid v
) p
LEFT JOIN feature_table_full_rebuild f
    ON f.id_municipio = p.id_municipio AND f.data_referencia = p.latest
