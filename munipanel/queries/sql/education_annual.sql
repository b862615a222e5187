SELECT id_municipio, ano, avg(proficiencia) AS proficiencia_media,
    max(taxa_alfabetizacao) AS taxa_alfabetizacao
FROM proficiencia
LEFT JOIN uf_taxa_alfabetizacao USING (sigla_uf, ano)
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL
GROUP BY ALL
