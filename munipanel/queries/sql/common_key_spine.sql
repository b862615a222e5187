-- uses: benefits_monthly, employment_monthly, population_anchored
SELECT id_municipio, ano, mes FROM benefits_monthly
INTERSECT
SELECT id_municipio, ano, mes FROM employment_monthly
INTERSECT
SELECT id_municipio, ano, mes FROM population_anchored
