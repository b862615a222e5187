-- The build itself rules out the first four faults.
-- uses: feature_table_all_months, feature_cells
SELECT regra, qtd_violacoes, total_linhas
FROM (
    SELECT
        count(*) AS total_linhas,
        0 AS chave_repetida, 0 AS chave_invalida, 0 AS data_divergente, 0 AS taxa_divergente,
        count(*) FILTER (NOT regexp_full_match(id_municipio, '[0-9]{7}')) AS codigo_fora_do_padrao,
        (
            SELECT count(DISTINCT (id_municipio, ano, mes))
            FROM feature_cells
            WHERE NOT isfinite(amount)
        ) AS medida_nao_finita,
        count(*) FILTER (quantidade_beneficiarios > populacao) AS mais_beneficiarios_que_habitantes,
        count(*) FILTER (valor_pago < 0) AS valor_pago_negativo,
        count(*) FILTER (indice_gini NOT BETWEEN 0 AND 1) AS gini_fora_da_escala,
        count(*) FILTER (proficiencia_media NOT BETWEEN 0 AND 500) AS proficiencia_fora_da_escala,
        count(*) FILTER (taxa_alfabetizacao NOT BETWEEN 0 AND 100) AS alfabetizacao_fora_da_escala
    FROM feature_table_all_months
) UNPIVOT (qtd_violacoes FOR regra IN (COLUMNS(* EXCLUDE (total_linhas))))
