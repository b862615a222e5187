-- The valid payments whose period makes a date.
-- uses: payments_valid
SELECT *, make_date(ano, mes, 1) AS paid_for FROM payments_valid WHERE ano BETWEEN 1 AND 9999
