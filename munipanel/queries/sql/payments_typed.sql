-- Every payment, conformed, with its booking month, its beneficiary and whether it is valid.
-- uses: payments_as_text
SELECT
    *,
    coalesce(cpf, nis) AS beneficiario_id,
    id_municipio IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12
        AND coalesce(cpf, nis) IS NOT NULL AS is_valid,
    CASE WHEN booked_year BETWEEN 1 AND 9999 AND booked_month BETWEEN 1 AND 12
        THEN make_date(booked_year, booked_month, 1) END AS competencia
FROM (
    SELECT
        *,
        TRY_CAST(coalesce(ano_referencia, ano_competencia) AS BIGINT) AS ano,
        TRY_CAST(coalesce(mes_referencia, mes_competencia) AS BIGINT) AS mes,
        TRY_CAST(ano_competencia AS BIGINT) AS booked_year,
        TRY_CAST(mes_competencia AS BIGINT) AS booked_month,
        nullif(regexp_extract(cpf_favorecido, '(?s)[^\s\v\x85\pZ](.*[^\s\v\x85\pZ])?'), '') AS cpf,
        nullif(regexp_extract(nis_favorecido, '(?s)[^\s\v\x85\pZ](.*[^\s\v\x85\pZ])?'), '') AS nis,
        TRY_CAST(valor_parcela AS DOUBLE) AS amount
    FROM payments_as_text
)
