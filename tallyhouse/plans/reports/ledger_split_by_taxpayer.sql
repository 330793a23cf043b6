WITH billing AS (
    SELECT mes, id_cidade, (sum(valor_total) * 100)::HUGEINT AS whole,
        (sum(if(tipo_documento = 'CNPJ', valor_total, 0)) * 100)::HUGEINT AS companies
    FROM revenue_fact GROUP BY ALL HAVING whole > 0 AND companies BETWEEN 0 AND whole
),
split AS (
    SELECT *, abs(valor * 100)::HUGEINT * companies AS product,
        (sign(valor) * (product // whole + if(product % whole * 2 >= whole, 1, 0)))::DECIMAL(24,0)
            * 0.01 AS share
    FROM (
        SELECT mes, id_cidade, natureza, sum(valor)::DECIMAL(24,2) AS valor FROM booked GROUP BY ALL
    )
    LEFT JOIN billing USING (mes, id_cidade)
)
SELECT mes, id_cidade, natureza, valor, coalesce(valor - share, 0)::DECIMAL(24,2) AS valor_cpf,
    coalesce(share, 0)::DECIMAL(24,2) AS valor_cnpj,
    if(share IS NULL, valor, 0)::DECIMAL(24,2) AS unallocated
FROM split
