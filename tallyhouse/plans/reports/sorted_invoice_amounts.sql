SELECT mes, coalesce(kind, 'CPF'), list(valordocumento ORDER BY valordocumento)
FROM billable LEFT JOIN (
    SELECT cidade AS codigodacidade, codigocliente AS cliente, min(tipo_documento) AS kind
    FROM typed_customers GROUP BY ALL
) USING (codigodacidade, cliente)
WHERE valordocumento IS NOT NULL GROUP BY ALL ORDER BY ALL
