-- uses: payments_typed
WITH booked AS (SELECT * FROM payments_typed WHERE is_valid AND competencia IS NOT NULL),
versions AS (
    SELECT id_municipio, ano, mes, competencia AS valido_de,
        lead(competencia) OVER (PARTITION BY id_municipio, ano, mes ORDER BY competencia)
            AS valido_ate
    FROM (SELECT DISTINCT id_municipio, ano, mes, competencia FROM booked)
)
SELECT versions.*, count(DISTINCT beneficiario_id) AS quantidade_beneficiarios,
    sum(amount) AS valor_pago
FROM versions
JOIN booked USING (id_municipio, ano, mes)
WHERE competencia <= valido_de
GROUP BY ALL
