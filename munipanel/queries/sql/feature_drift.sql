-- uses: feature_table_all_months
WITH cells AS (
    SELECT coluna, ano, amount, CASE WHEN isfinite(amount) THEN round(amount, 6) END AS rounded
    FROM (
        SELECT ano, COLUMNS(* EXCLUDE (id_municipio, ano, mes, data_referencia, atualizado_em))::DOUBLE
        FROM feature_table_all_months
    ) UNPIVOT INCLUDE NULLS (amount FOR coluna IN (COLUMNS(* EXCLUDE (ano))))
), two_years AS (
    SELECT *, true AS own FROM cells
    UNION ALL
    SELECT * REPLACE (ano + 1 AS ano), false FROM cells
), shares AS (
    SELECT
        *,
        count(rounded) FILTER (own) OVER below / nullif(count(rounded) FILTER (own) OVER whole, 0)
        - count(rounded) FILTER (NOT own) OVER below
        / nullif(count(rounded) FILTER (NOT own) OVER whole, 0) AS gap
    FROM two_years
    WINDOW whole AS (PARTITION BY coluna, ano), below AS (PARTITION BY coluna, ano ORDER BY rounded)
)
SELECT
    coluna,
    ano,
    count(rounded) FILTER (own) AS qtd_valores,
    count(rounded) FILTER (NOT own) AS qtd_valores_anterior,
    max(abs(gap)) AS distancia,
    100 * avg((amount IS NULL)::INT) FILTER (own) AS percentual_nulls,
    100 * avg((amount IS NULL)::INT) FILTER (NOT own) AS percentual_nulls_anterior
FROM shares
GROUP BY coluna, ano
HAVING bool_or(own) AND bool_or(NOT own)
