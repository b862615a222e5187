SELECT * EXCLUDE (is_cancelled, ano_declaracao, mes_declaracao),
    count(*) FILTER (is_cancelled) AS qtd_exclusoes,
    count(*) FILTER (NOT is_cancelled) AS qtd_movimentos
FROM (
    SELECT *, FALSE AS is_cancelled FROM caged
    UNION ALL BY NAME
    SELECT *, FALSE AS is_cancelled FROM caged_fora_prazo
    UNION ALL BY NAME
    SELECT *, TRUE AS is_cancelled FROM caged_excluida
)
GROUP BY ALL
HAVING qtd_exclusoes > qtd_movimentos
