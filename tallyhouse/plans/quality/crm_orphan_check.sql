WITH children(link, parent, key) AS (
    SELECT 'package_contract', 'contract', idcontrato::TEXT FROM pacotesdiarios
    UNION ALL SELECT 'contract_customer', 'customer', cidade || '/' || codigodocliente
        FROM contratos
    UNION ALL SELECT 'contract_city', 'city', cidade::TEXT FROM contratos
    UNION ALL SELECT 'invoice_customer', 'customer', codigodacidade || '/' || cliente
        FROM docreceber
    UNION ALL SELECT 'invoice_city', 'city', codigodacidade::TEXT FROM docreceber
    UNION ALL SELECT 'city_region', 'region', codigo_regional::TEXT FROM cidade
),
parents(parent, key) AS (
    SELECT 'contract', id::TEXT FROM contratos
    UNION ALL SELECT 'customer', cidade || '/' || codigocliente FROM clientes
    UNION ALL SELECT 'city', codigodacidade::TEXT FROM cidade
    UNION ALL SELECT 'region', codigo::TEXT FROM regional
)
SELECT link, count(*) AS child_rows, count(*) - count(key) AS null_refs,
    count(key) - count(found) AS orphan_rows, count(*) FILTER (found = 1) AS single_rows,
    count(*) FILTER (found > 1) AS multi_rows,
    count(DISTINCT key) FILTER (found IS NULL) AS orphan_keys
FROM children LEFT JOIN (SELECT *, count(*) AS found FROM parents GROUP BY ALL) USING (parent, key)
GROUP BY link
