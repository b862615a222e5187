SELECT id_municipio, ano, serie, disciplina, count(DISTINCT id_aluno) AS qtd_alunos,
    count(DISTINCT id_escola) AS qtd_escolas, avg(proficiencia) AS proficiencia_media,
    sum(proficiencia * peso_aluno) FILTER (peso_aluno > 0)
        / sum(peso_aluno) FILTER (peso_aluno > 0 AND proficiencia IS NOT NULL)
        AS proficiencia_ponderada
FROM proficiencia
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL
GROUP BY ALL
