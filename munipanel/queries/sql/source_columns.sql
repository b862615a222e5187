-- The columns of the sources, and whether each is stored as text.
SELECT tabela, column_name AS coluna, column_type = 'VARCHAR' AS is_text
FROM (
    SELECT 'bolsa_familia_antigo' AS tabela, * FROM (DESCRIBE bolsa_familia_antigo)
    UNION ALL SELECT 'novo_bolsa_familia', * FROM (DESCRIBE novo_bolsa_familia)
    UNION ALL SELECT 'bpc', * FROM (DESCRIBE bpc)
    UNION ALL SELECT 'caged', * FROM (DESCRIBE caged)
    UNION ALL SELECT 'caged_fora_prazo', * FROM (DESCRIBE caged_fora_prazo)
    UNION ALL SELECT 'caged_excluida', * FROM (DESCRIBE caged_excluida)
    UNION ALL SELECT 'pib', * FROM (DESCRIBE pib)
    UNION ALL SELECT 'gini', * FROM (DESCRIBE gini)
    UNION ALL SELECT 'proficiencia', * FROM (DESCRIBE proficiencia)
    UNION ALL SELECT 'uf_taxa_alfabetizacao', * FROM (DESCRIBE uf_taxa_alfabetizacao)
    UNION ALL SELECT 'populacao', * FROM (DESCRIBE populacao)
)
