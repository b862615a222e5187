-- uses: payments_dated
WITH members AS (SELECT beneficiario_id, min(paid_for) AS coorte FROM payments_dated GROUP BY ALL),
sizes AS (SELECT coorte, count(*) AS tamanho_coorte FROM members GROUP BY ALL)
SELECT coorte, date_diff('month', coorte, paid_for) AS meses_decorridos,
    count(DISTINCT beneficiario_id) AS qtd_ativos, tamanho_coorte,
    count(DISTINCT beneficiario_id) / tamanho_coorte AS taxa_retencao
FROM payments_dated
JOIN members USING (beneficiario_id)
JOIN sizes USING (coorte)
GROUP BY coorte, meses_decorridos, tamanho_coorte
