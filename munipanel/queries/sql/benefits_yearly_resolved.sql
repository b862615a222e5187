-- uses: payments_typed, beneficiary_identity_resolution
SELECT id_municipio, ano, count(DISTINCT beneficiario_id) AS quantidade_beneficiarios,
    count(DISTINCT coalesce(c.pessoa_id, n.pessoa_id)) AS quantidade_pessoas,
    count(*) FILTER (c.pessoa_id IS NULL AND n.pessoa_id IS NULL) AS qtd_sem_pessoa
FROM payments_typed
LEFT JOIN beneficiary_identity_resolution c ON c.tipo = 'cpf' AND c.identificador = cpf
LEFT JOIN beneficiary_identity_resolution n ON n.tipo = 'nis' AND n.identificador = nis
WHERE is_valid
GROUP BY ALL
