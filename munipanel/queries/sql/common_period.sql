-- uses: period_coverage
SELECT max(data_inicio) AS data_inicio, min(data_fim) AS data_fim
FROM period_coverage
WHERE NOT EXISTS (SELECT * FROM period_coverage WHERE data_inicio IS NULL)
