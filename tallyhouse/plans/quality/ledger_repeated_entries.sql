SELECT documento, conta, city_name, data, valor, count(*) AS copies,
    count(DISTINCT arquivo) AS workbooks,
    first(arquivo ORDER BY recebido_em, arquivo, linha) AS first_arquivo,
    first(linha ORDER BY recebido_em, arquivo, linha) AS first_linha,
    (sum(valor) - valor)::DECIMAL(24,2) AS excess
FROM booked WHERE documento <> ''
GROUP BY documento, conta, city_name, data, valor HAVING count(*) > 1
