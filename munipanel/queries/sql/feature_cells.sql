-- One row per non-null measure of the monthly feature table.
-- uses: feature_table_all_months
UNPIVOT (
    SELECT id_municipio, ano, mes,
        COLUMNS(* EXCLUDE (id_municipio, ano, mes, data_referencia, atualizado_em))::DOUBLE
    FROM feature_table_all_months
)
ON COLUMNS(* EXCLUDE (id_municipio, ano, mes)) INTO NAME coluna VALUE amount
