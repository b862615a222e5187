-- The raw rows of the three programmes, with every column as text.
SELECT 'bolsa_familia_antigo' AS programa, COLUMNS(*)::VARCHAR FROM bolsa_familia_antigo
UNION ALL BY NAME
SELECT 'novo_bolsa_familia' AS programa, COLUMNS(*)::VARCHAR FROM novo_bolsa_familia
UNION ALL BY NAME
SELECT 'bpc' AS programa, COLUMNS(*)::VARCHAR FROM bpc
