-- uses: benefits_monthly
SELECT
    id_municipio, ano, mes, people AS quantidade_beneficiarios,
    max(earlier_people) FILTER (months_ago = 1) AS quantidade_mes_anterior,
    (people - max(earlier_people) FILTER (months_ago = 12))
        / max(earlier_people) FILTER (months_ago = 12) AS variacao_anual,
    count(*) FILTER (months_ago BETWEEN 0 AND 11) AS meses_presentes,
    sum(earlier_amount) FILTER (months_ago BETWEEN 0 AND 11) AS valor_pago_12_meses
FROM (
    SELECT a.id_municipio, a.ano, a.mes, a.quantidade_beneficiarios AS people,
        b.quantidade_beneficiarios AS earlier_people, b.valor_pago AS earlier_amount,
        (a.ano - b.ano) * 12 + a.mes - b.mes AS months_ago
    FROM benefits_monthly a
    JOIN benefits_monthly b USING (id_municipio)
    WHERE a.ano BETWEEN 1 AND 9999 AND b.ano BETWEEN 1 AND 9999
)
GROUP BY id_municipio, ano, mes, people
