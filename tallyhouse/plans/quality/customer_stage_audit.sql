WITH extracted AS (
    SELECT *, list_count([descricaosituacaocontrato, regional, cidade]) = 3 AS complete,
        (id_regional_crm, id_cidade_crm, tipo_documento) AS pivot_group
    FROM raw_customers
),
counts AS (
    SELECT data,
        (SELECT count(*) FROM pacotesdiarios WHERE dataposicao = d.data) AS packages,
        (SELECT count(*) FROM package_matches WHERE dataposicao = d.data) AS matches,
        (SELECT count(*) FROM package_matches WHERE dataposicao = d.data AND excluded)
            AS name_excluded,
        (SELECT count(*) FROM extracted WHERE data_posicao = d.data) AS extract_rows,
        (SELECT count(*) FROM extracted WHERE data_posicao = d.data AND NOT complete)
            AS null_dropped,
        (SELECT count(DISTINCT pivot_group) FROM extracted WHERE data_posicao = d.data AND complete)
            AS pivot_rows,
        (SELECT count(*) FROM staged_customers s WHERE s.data = d.data) AS final_rows
    FROM snapshot_days d
)
SELECT * EXCLUDE (final_rows), pivot_rows - final_rows AS list_excluded, final_rows FROM counts
