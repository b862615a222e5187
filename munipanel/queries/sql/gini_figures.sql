SELECT left(printf('%02d', TRY_CAST(id_uf AS BIGINT)), 2) AS id_uf,
    TRY_CAST(ano AS BIGINT) AS ano, TRY_CAST(gini_pib AS DOUBLE) AS gini_pib
FROM gini
