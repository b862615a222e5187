-- uses: payments_as_text
WITH pooled AS (
    SELECT id_municipio, sigla_uf FROM payments_as_text
    UNION ALL SELECT id_municipio, sigla_uf FROM caged
    UNION ALL SELECT id_municipio, sigla_uf FROM proficiencia
),
usual AS (
    SELECT id_municipio, sigla_uf AS state
    FROM pooled
    WHERE regexp_matches(sigla_uf, '[^\s\v\x85\pZ]')
    GROUP BY id_municipio, sigla_uf
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY count(*) DESC, sigla_uf) = 1
)
SELECT id_municipio, count(*) AS qtd_linhas,
    (id_municipio IN (SELECT id_municipio FROM populacao)) IS TRUE AS conhecido,
    state AS sigla_uf,
    count(*) FILTER (regexp_matches(sigla_uf, '[^\s\v\x85\pZ]') AND sigla_uf <> state)
        AS qtd_divergentes
FROM pooled
LEFT JOIN usual USING (id_municipio)
WHERE id_municipio IS NOT NULL
GROUP BY id_municipio, state
