-- uses: payments_valid
WITH residences AS (
    SELECT beneficiario_id, ano, mes, any_value(id_municipio) AS municipio_destino
    FROM payments_valid
    GROUP BY ALL
    HAVING count(DISTINCT id_municipio) = 1
),
steps AS (
    SELECT *, lag(municipio_destino) OVER history AS municipio_origem
    FROM residences
    WINDOW history AS (PARTITION BY beneficiario_id ORDER BY ano, mes)
)
SELECT ano, municipio_origem, municipio_destino, count(*) AS qtd_mudancas,
    count(DISTINCT beneficiario_id) AS quantidade_beneficiarios
FROM steps
WHERE municipio_origem <> municipio_destino
GROUP BY ALL
