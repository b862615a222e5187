-- uses: payments_typed
SELECT programa, id_municipio, ano, mes, beneficiario_id, amount AS valor_pago
FROM payments_typed
WHERE is_valid
