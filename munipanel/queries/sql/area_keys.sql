-- The months that each subject area covers; an annual figure covers January to December.
-- uses: benefits_monthly, employment_monthly, population_anchored, economy_annual, education_annual
SELECT *, make_date(ano, mes, 1) AS covered
FROM (
    SELECT 'beneficios' AS fonte, id_municipio, ano, mes FROM benefits_monthly
    UNION ALL SELECT 'caged', id_municipio, ano, mes FROM employment_monthly
    UNION ALL SELECT 'populacao', id_municipio, ano, mes FROM population_anchored
    UNION ALL SELECT 'pib', id_municipio, ano, unnest(range(1, 13)) FROM economy_annual
    UNION ALL SELECT 'educacao', id_municipio, ano, unnest(range(1, 13)) FROM education_annual
)
WHERE ano BETWEEN 1 AND 9999
