-- Two months before 15 January 2025, the first month to start is December 2024.
-- uses: benefits_with_rate
SELECT id_municipio, ano, mes, make_date(ano, mes, 1) AS data_referencia,
    * EXCLUDE (id_municipio, ano, mes)
FROM benefits_with_rate
WHERE (ano = 2024 AND mes = 12) OR ano BETWEEN 2025 AND 9999
