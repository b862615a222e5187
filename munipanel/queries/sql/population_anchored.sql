SELECT id_municipio, ano, 12::BIGINT AS mes, max(populacao) AS populacao
FROM populacao
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL
GROUP BY ALL
