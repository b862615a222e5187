-- uses: payments_typed
SELECT programa, id_municipio, ano, mes, cpf AS cpf_favorecido, nis AS nis_favorecido,
    amount AS valor_parcela
FROM payments_typed
