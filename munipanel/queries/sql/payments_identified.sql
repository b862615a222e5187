-- Every payment with its two identifiers, where they aren't placeholders.
-- uses: payments_typed
SELECT *,
    CASE WHEN replace(cpf, left(cpf, 1), '') <> '' THEN 'cpf:' || cpf END AS cpf_node,
    CASE WHEN replace(nis, left(nis, 1), '') <> '' THEN 'nis:' || nis END AS nis_node
FROM payments_typed
