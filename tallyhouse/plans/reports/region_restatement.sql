SELECT ano, region_then, id_regional AS region_now, count(*) AS entries,
    count(DISTINCT id_cidade) AS cities, sum(valor)::DECIMAL(24,2) AS valor
FROM ledger_as_of WHERE valor IS NOT NULL AND id_tempo IS NOT NULL AND id_cidade IS NOT NULL
GROUP BY ALL
