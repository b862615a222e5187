SELECT 'beneficios_cidadao' AS categoria, 'bolsa_familia_antigo' AS tabela,
    count(*) AS total_linhas
FROM bolsa_familia_antigo
UNION ALL SELECT 'beneficios_cidadao', 'novo_bolsa_familia', count(*) FROM novo_bolsa_familia
UNION ALL SELECT 'beneficios_cidadao', 'bpc', count(*) FROM bpc
UNION ALL SELECT 'caged', 'caged', count(*) FROM caged
UNION ALL SELECT 'caged', 'caged_fora_prazo', count(*) FROM caged_fora_prazo
UNION ALL SELECT 'caged', 'caged_excluida', count(*) FROM caged_excluida
UNION ALL SELECT 'pib', 'pib', count(*) FROM pib
UNION ALL SELECT 'pib', 'gini', count(*) FROM gini
UNION ALL SELECT 'saeb', 'proficiencia', count(*) FROM proficiencia
UNION ALL SELECT 'saeb', 'uf_taxa_alfabetizacao', count(*) FROM uf_taxa_alfabetizacao
UNION ALL SELECT 'populacao', 'populacao', count(*) FROM populacao
