-- A CSV file can't tell the empty string from null; everything else survives.
SELECT * REPLACE (
    nullif(id_municipio, '') AS id_municipio,
    nullif(cpf_favorecido, '') AS cpf_favorecido,
    nullif(nis_favorecido, '') AS nis_favorecido,
    nullif(sigla_uf, '') AS sigla_uf,
    nullif(nome_favorecido, '') AS nome_favorecido
)
FROM novo_bolsa_familia
