WITH requests(request, data_ref) AS (
    SELECT 'latest', max(data) FROM snapshot_days UNION ALL SELECT 'asked', DATE '2025-06-30'
)
SELECT request, descricaosituacaocontrato, data_ref, count(*) AS packages,
    count(DISTINCT idcontrato) AS contracts,
    coalesce(sum(valorpacotedesconto), 0)::DECIMAL(24,2) AS valor
FROM requests JOIN pacotesdiarios ON dataposicao = data_ref GROUP BY ALL
