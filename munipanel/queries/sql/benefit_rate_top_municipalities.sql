-- uses: feature_table_full_rebuild
SELECT left(id_municipio, 2) AS id_uf, ano, row_number() OVER ranking AS posicao, id_municipio,
    quantidade_beneficiarios, populacao, beneficiarios_por_1000_habitantes
FROM feature_table_full_rebuild
WHERE beneficiarios_por_1000_habitantes IS NOT NULL
WINDOW ranking AS (
    PARTITION BY left(id_municipio, 2), ano
    ORDER BY beneficiarios_por_1000_habitantes DESC, id_municipio
)
QUALIFY posicao <= 10
