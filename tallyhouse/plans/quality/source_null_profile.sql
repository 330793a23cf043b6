WITH cells AS (
    SELECT 'lancamentos' AS source_table, * FROM (SELECT COLUMNS(*)::TEXT FROM lancamentos)
        UNPIVOT INCLUDE NULLS (cell FOR source_column IN (COLUMNS(*)))
    UNION ALL SELECT 'pacotesdiarios', * FROM (SELECT COLUMNS(*)::TEXT FROM pacotesdiarios)
        UNPIVOT INCLUDE NULLS (cell FOR source_column IN (COLUMNS(*)))
    UNION ALL SELECT 'docreceber', * FROM (SELECT COLUMNS(*)::TEXT FROM docreceber)
        UNPIVOT INCLUDE NULLS (cell FOR source_column IN (COLUMNS(*)))
    UNION ALL SELECT 'contratos', * FROM (SELECT COLUMNS(*)::TEXT FROM contratos)
        UNPIVOT INCLUDE NULLS (cell FOR source_column IN (COLUMNS(*)))
    UNION ALL SELECT 'clientes', * FROM (SELECT COLUMNS(*)::TEXT FROM clientes)
        UNPIVOT INCLUDE NULLS (cell FOR source_column IN (COLUMNS(*)))
    UNION ALL SELECT 'orcamento', * FROM (SELECT COLUMNS(*)::TEXT FROM orcamento)
        UNPIVOT INCLUDE NULLS (cell FOR source_column IN (COLUMNS(*)))
)
SELECT source_table, source_column, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, '[\t-\r\x85\pZ]*')) AS blank_count,
    null_count / row_count AS null_share, null_count = row_count AS all_null
FROM cells GROUP BY source_table, source_column
