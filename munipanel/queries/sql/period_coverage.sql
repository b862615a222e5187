-- uses: area_keys
SELECT fonte, min(covered) AS data_inicio, max(covered) AS data_fim
FROM (SELECT unnest(['beneficios', 'caged', 'populacao', 'pib', 'educacao']) AS fonte)
LEFT JOIN area_keys USING (fonte)
GROUP BY fonte
