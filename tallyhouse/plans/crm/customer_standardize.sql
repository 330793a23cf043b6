SELECT cidade, codigocliente,
    upper(trim(regexp_replace(
        regexp_replace(strip_accents(translate(nome, 'ºª', 'oa')),
            '[^A-Za-z0-9\t-\r\x85\pZ]', '', 'g'),
        '[\t-\r\x85\pZ]+', ' ', 'g'))) AS nome_limpo,
    regexp_replace(coalesce(cpf_cnpj, ''), '[^0-9]', '', 'g') AS tax_digits,
    tipo_documento, length(tax_digits) IN (11, 14) AS well_formed
FROM typed_customers
