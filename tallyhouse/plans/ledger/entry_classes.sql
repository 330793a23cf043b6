SELECT mes, conta, item IS NOT NULL AS is_charted, id_natureza, id_item, id_detalhe, valor,
    bool_and(sound) OVER (PARTITION BY arquivo) AS loaded
FROM ledger_fates WHERE NOT dropped
