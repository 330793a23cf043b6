WITH keys(lookup, key) AS (
    SELECT 'customer', cidade || '/' || codigocliente FROM clientes
    UNION ALL SELECT 'crm_city', codigodacidade::TEXT FROM cidade
    UNION ALL SELECT 'crm_region', codigo::TEXT FROM regional
    UNION ALL SELECT 'chart', conta FROM chart_rows
    UNION ALL SELECT 'bridge', id_cidade::TEXT FROM dim_regional_cidade WHERE flag_atual
    UNION ALL SELECT 'city_name', folded FROM members WHERE dimensao = 'cidade'
    UNION ALL SELECT 'label', dimensao || '/' || label FROM members
        WHERE dimensao IN ('conta', 'item', 'detalhe', 'natureza')
    UNION ALL SELECT 'crm_id', dimensao || '/' || id_crm FROM members
        WHERE dimensao IN ('cidade', 'regional')
)
SELECT lookup, coalesce(sum(repeats), 0)::BIGINT AS keyed_rows, count(key) AS distinct_keys,
    count(*) FILTER (repeats > 1) AS repeated_keys, coalesce(max(repeats), 0) AS largest_repeat,
    repeated_keys = 0 AS passed
FROM unnest(['customer', 'crm_city', 'crm_region', 'chart', 'bridge', 'city_name', 'label',
    'crm_id']) lookups(lookup)
LEFT JOIN (SELECT *, count(*) AS repeats FROM keys WHERE key IS NOT NULL GROUP BY ALL)
    USING (lookup)
GROUP BY lookup
