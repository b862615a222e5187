-- uses: feature_cells
WITH measures AS (
    SELECT unnest([
        'quantidade_beneficiarios', 'valor_pago', 'saldo_emprego', 'media_salario_mensal',
        'pib_per_capita', 'indice_gini', 'populacao', 'beneficiarios_por_1000_habitantes',
        'proficiencia_media', 'taxa_alfabetizacao'
    ]) AS coluna
),
observed AS (
    SELECT a.coluna AS coluna_a, b.coluna AS coluna_b, count(*) AS pairs,
        CASE WHEN min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount)
            THEN corr(a.amount, b.amount) END AS correlacao
    FROM feature_cells a
    JOIN feature_cells b USING (id_municipio, ano, mes)
    WHERE a.coluna < b.coluna AND isfinite(a.amount) AND isfinite(b.amount)
    GROUP BY ALL
)
SELECT a.coluna AS coluna_a, b.coluna AS coluna_b, coalesce(pairs, 0) AS qtd_pares, correlacao
FROM measures a
JOIN measures b ON a.coluna < b.coluna
LEFT JOIN observed ON coluna_a = a.coluna AND coluna_b = b.coluna
