SELECT descricaosituacaocontrato, count(*) AS packages, count(DISTINCT idcontrato) AS contracts,
    min(dataposicao) AS first_day, max(dataposicao) AS last_day, situacao AS resembles,
    coalesce(sum(valorpacotedesconto), 0)::DECIMAL(24,2) AS valor
FROM pacotesdiarios
LEFT JOIN statuses ON strip_accents(upper(situacao)) = strip_accents(upper(trim(
    regexp_replace(descricaosituacaocontrato, '[\t-\r\x85\pZ]+', ' ', 'g'))))
WHERE coalesce(descricaosituacaocontrato <> situacao, true)
GROUP BY ALL
