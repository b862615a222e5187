SELECT id_municipio, TRY_CAST(ano AS BIGINT) AS ano, TRY_CAST(pib AS DOUBLE) AS pib FROM pib
