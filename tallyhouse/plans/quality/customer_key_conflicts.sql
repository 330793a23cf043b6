WITH repeated AS (
    SELECT cidade AS codigodacidade, codigocliente AS cliente, count(*) AS customer_rows,
        count(DISTINCT tipo_documento) > 1 AS mixed_types
    FROM typed_customers WHERE cidade IS NOT NULL AND codigocliente IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
)
SELECT codigodacidade, cliente, customer_rows, mixed_types, count(id) AS invoices,
    coalesce(sum(valordocumento), 0)::DECIMAL(24,2) AS billed,
    (billed * (customer_rows - 1))::DECIMAL(24,2) AS overstated
FROM repeated LEFT JOIN billable USING (codigodacidade, cliente)
GROUP BY codigodacidade, cliente, customer_rows, mixed_types
