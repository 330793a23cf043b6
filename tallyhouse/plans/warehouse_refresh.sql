WITH stored AS (
    SELECT 'fato_dre' AS fact, id_tempo, valor AS measure FROM ledger_fact WHERE loaded
    UNION ALL
    SELECT 'fato_clientes', id_tempo,
        if(id_tempo = max(id_tempo) OVER (PARTITION BY id_tempo // 100), total_clientes_ativos, 0)
    FROM customer_fact WHERE loaded
    UNION ALL
    SELECT 'fato_receita_doc', id_tempo, valor_total FROM revenue_fact WHERE loaded
)
SELECT fact, make_date(id_tempo // 10000, id_tempo // 100 % 100, 1) AS mes, count(*) AS fact_rows,
    max(id_tempo) AS last_id_tempo, coalesce(sum(measure), 0)::DECIMAL(24,2) AS total
FROM stored GROUP BY ALL
