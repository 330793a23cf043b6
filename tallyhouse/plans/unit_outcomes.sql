WITH units AS (
    SELECT 'fato_dre' AS fact, arquivo AS unit FROM lancamentos
    UNION ALL SELECT 'fato_clientes', dataposicao::VARCHAR FROM pacotesdiarios
    UNION ALL SELECT 'fato_receita_doc', mes::VARCHAR FROM billable
),
judged AS (
    SELECT 'fato_dre' AS fact, arquivo AS unit, sound, valor AS measure
    FROM ledger_fates WHERE NOT dropped
    UNION ALL
    SELECT 'fato_clientes', data::VARCHAR, list_count([id_tempo, id_regional, id_cidade]) = 3,
        total_clientes_ativos
    FROM customer_fact
    UNION ALL
    SELECT 'fato_receita_doc', mes::VARCHAR, list_count([id_tempo, id_regional, id_cidade]) = 3,
        valor_total
    FROM revenue_fact
)
SELECT fact, unit, source_rows, count(sound) AS row_count, count(*) FILTER (NOT sound) AS faults,
    if(faults = 0, row_count, 0) AS fact_rows, if(faults = 0, coalesce(sum(measure), 0), 0) AS total
FROM (SELECT fact, unit, count(*) AS source_rows FROM units WHERE unit IS NOT NULL GROUP BY ALL)
LEFT JOIN judged USING (fact, unit)
GROUP BY fact, unit, source_rows
