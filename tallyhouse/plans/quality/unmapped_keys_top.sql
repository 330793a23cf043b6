WITH facts AS (
    SELECT 'customers' AS flow, * FROM customer_fact
    UNION ALL BY NAME SELECT 'revenue' AS flow, mes AS data, * FROM revenue_fact
),
unmapped(flow, dimensao, source_key, source_name) AS (
    SELECT flow, 'regional', id_regional_crm::TEXT, regional FROM facts WHERE id_regional IS NULL
    UNION ALL SELECT flow, 'cidade', id_cidade_crm::TEXT, cidade FROM facts WHERE id_cidade IS NULL
    UNION ALL SELECT flow, 'tempo', data::TEXT, NULL FROM facts WHERE id_tempo IS NULL
)
SELECT *,
    row_number() OVER (PARTITION BY flow, dimensao ORDER BY registros DESC, source_key)::INT
        AS place,
    sum(registros) OVER (PARTITION BY flow, dimensao)::BIGINT AS unmapped_rows
FROM (SELECT *, count(*) AS registros FROM unmapped GROUP BY ALL)
QUALIFY place <= 50
