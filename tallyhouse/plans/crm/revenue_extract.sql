SELECT * RENAME (mes AS faturamento),
    row_number() OVER (PARTITION BY mes ORDER BY regional NULLS LAST, cidade NULLS LAST,
        tipo_documento, id_regional_crm, id_cidade_crm) AS report_order
FROM raw_revenue
