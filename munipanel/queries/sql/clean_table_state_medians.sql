-- uses: feature_table_all_months, feature_cells
WITH filled AS (
    SELECT id_municipio, ano, mes, data_referencia,
        coalesce(
            COLUMNS(* EXCLUDE (id_municipio, ano, mes, data_referencia)),
            quantile_disc(COLUMNS(* EXCLUDE (id_municipio, ano, mes, data_referencia)), 0.5)
                OVER (PARTITION BY left(id_municipio, 2), ano),
            quantile_disc(COLUMNS(* EXCLUDE (id_municipio, ano, mes, data_referencia)), 0.5) OVER ()
        )
    FROM (SELECT * EXCLUDE (atualizado_em) FROM feature_table_all_months)
),
present AS (SELECT id_municipio, ano, mes, count(*) AS cells FROM feature_cells GROUP BY ALL)
SELECT filled.*, (SELECT count(DISTINCT coluna) FROM feature_cells) - cells AS qtd_imputados
FROM filled
JOIN present USING (id_municipio, ano, mes)
