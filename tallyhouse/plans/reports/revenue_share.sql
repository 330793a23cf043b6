SELECT *, qtd_docs / sum(qtd_docs) OVER city_month AS docs_share,
    valor_total::DOUBLE / nullif(sum(valor_total) OVER city_month, 0) AS value_share,
    valor_total::DOUBLE / qtd_docs AS average_invoice
FROM (
    SELECT mes, id_cidade_crm, tipo_documento, sum(qtd_docs)::BIGINT AS qtd_docs,
        coalesce(sum(valor_total), 0)::DECIMAL(24,2) AS valor_total
    FROM raw_revenue GROUP BY ALL
)
WINDOW city_month AS (PARTITION BY mes, id_cidade_crm)
