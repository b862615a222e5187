SELECT * FROM caged WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12
