-- uses: payments_identified
WITH RECURSIVE links AS (
    SELECT cpf_node AS a, nis_node AS b FROM payments_identified
    UNION
    SELECT nis_node, cpf_node FROM payments_identified
),
reachable(node, other) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION
    SELECT node, b FROM reachable JOIN links ON other = a WHERE b IS NOT NULL
)
SELECT left(node, 3) AS tipo, substring(node, 5) AS identificador, min(other) AS pessoa_id,
    count(*) AS qtd_identificadores
FROM reachable
GROUP BY node
