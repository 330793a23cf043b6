WITH lines AS (
    SELECT make_date(f.id_tempo // 10000, f.id_tempo // 100 % 100, 1) AS mes, scope,
        if(scope = 'region', id_regional, NULL) AS region, nivel::INT AS nivel,
        if(nivel > 0, id_natureza, NULL) AS nature, if(nivel > 1, id_item, NULL) AS line,
        if(nivel > 2, id_detalhe, NULL) AS sub_line,
        count(*) AS entries, coalesce(sum(valor), 0)::DECIMAL(24,2) AS valor
    FROM ledger_fact f LEFT JOIN dim_regional_cidade USING (id_regcid),
        (VALUES ('company'), ('region')) scopes(scope), range(4) levels(nivel)
    WHERE loaded GROUP BY ALL
),
names AS (
    SELECT dimensao, id_membro, tidy FROM dim_membros JOIN forms ON text = coalesce(nome, '')
)
SELECT mes, scope, region AS id_regional, nivel, nature AS id_natureza, line AS id_item,
    sub_line AS id_detalhe, r.tidy AS regional, n.tidy AS natureza, i.tidy AS item,
    d.tidy AS detalhe, entries, valor
FROM lines
LEFT JOIN names r ON r.dimensao = 'regional' AND r.id_membro = region
LEFT JOIN names n ON n.dimensao = 'natureza' AND n.id_membro = nature
LEFT JOIN names i ON i.dimensao = 'item' AND i.id_membro = line
LEFT JOIN names d ON d.dimensao = 'detalhe' AND d.id_membro = sub_line
