-- Terms shared by the specifications. DuckDB has no NFKD, so folding is spelt out for Portuguese.
WITH texts AS (
    SELECT '' AS text
    UNION SELECT unnest([documento, regexp_replace(conta, '\.0$', ''), cidade_apos_rateio])
        FROM lancamentos
    UNION SELECT unnest([conta, item_da_dre, detalhes_do_item_da_dre, natureza]) FROM plano_contas
    UNION SELECT nome FROM dim_membros
    UNION SELECT nomedacidade FROM cidade
    UNION SELECT descricao FROM regional
),
forms AS (
    SELECT text,
        trim(regexp_replace(text, '[\t-\r\x85\pZ]+', ' ', 'g')) AS tidy,
        upper(tidy) AS label,
        trim(strip_accents(translate(label, 'ºª', 'oa'))) AS folded
    FROM texts
),
members AS (
    SELECT m.*, f.label, f.folded FROM dim_membros m JOIN forms f ON f.text = coalesce(m.nome, '')
),
member_by_label AS (
    SELECT dimensao, label, min(id_membro) AS id FROM members GROUP BY ALL HAVING count(*) = 1
),
city_by_name AS (
    SELECT folded, min(id_membro) AS id FROM members WHERE dimensao = 'cidade'
    GROUP BY ALL HAVING count(*) = 1
),
warehouse_ids AS (
    SELECT dimensao, id_crm, min(id_membro) AS id FROM dim_membros GROUP BY ALL HAVING count(*) = 1
),
current_versions AS (
    SELECT * FROM dim_regional_cidade WHERE flag_atual
    QUALIFY count(*) OVER (PARTITION BY id_cidade) = 1
),
chart_rows AS (
    SELECT p.linha, c.tidy AS conta, n.label AS natureza, i.label AS item, d.label AS detalhe,
        n.tidy AS tidy_natureza, i.tidy AS tidy_item, d.tidy AS tidy_detalhe
    FROM plano_contas p
    JOIN forms c ON c.text = coalesce(p.conta, '')
    JOIN forms n ON n.text = coalesce(p.natureza, '')
    JOIN forms i ON i.text = coalesce(p.item_da_dre, '')
    JOIN forms d ON d.text = coalesce(p.detalhes_do_item_da_dre, '')
),
chart AS (
    SELECT * FROM chart_rows QUALIFY linha = max(linha) OVER (PARTITION BY conta)
),
read_entries AS (
    SELECT l.arquivo, l.linha, l.recebido_em, l.total_re, d.tidy AS documento, a.tidy AS conta,
        CASE
            WHEN c.folded IN ('SAO PAULO', 'SAO PAULO REGIONAL') THEN 'TAUBATE'
            WHEN c.folded = 'SAPUCAI MIRIM' THEN 'SAPUCAI-MIRIM'
            ELSE regexp_replace(c.folded, '^(BETIM|DIVINOPOLIS|ITAJUBA|ITAUNA|LAVRAS|'
                || 'PASSOS|UNAI|VARGINHA|MONTES CLAROS) REGIONAL$', '\1')
        END AS city_name,
        CASE
            WHEN regexp_full_match(data_lancamento, '\d{4}-\d\d-\d\d')
                THEN try_strptime(data_lancamento, '%Y-%m-%d')
            WHEN regexp_full_match(data_lancamento, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(data_lancamento, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(data_lancamento, '\d\d/\d\d/\d{4}')
                THEN try_strptime(data_lancamento, '%d/%m/%Y')
        END::DATE AS data,
        CASE WHEN regexp_full_match(total_re, '-?\d+(\.\d+)?')
            THEN try_cast(total_re AS DECIMAL(14,2)) END AS valor
    FROM lancamentos l
    JOIN forms d ON d.text = coalesce(l.documento, '')
    JOIN forms a ON a.text = regexp_replace(coalesce(l.conta, ''), '\.0$', '')
    JOIN forms c ON c.text = coalesce(l.cidade_apos_rateio, '')
),
ledger AS (
    SELECT e.*, date_trunc('month', data)::DATE AS mes, year(data)::INT AS ano,
        CASE WHEN year(data) BETWEEN 2022 AND 2026
            THEN strftime(data, '%Y%m%d')::BIGINT END AS id_tempo,
        chart.natureza, chart.item, chart.detalhe,
        i.id AS id_item, n.id AS id_natureza, d.id AS id_detalhe, a.id AS id_conta,
        c.id AS id_cidade, v.id_regcid, v.id_regional
    FROM read_entries e
    LEFT JOIN chart ON chart.conta = e.conta
    LEFT JOIN member_by_label i ON i.dimensao = 'item' AND i.label = coalesce(chart.item, '')
    LEFT JOIN member_by_label n
        ON n.dimensao = 'natureza' AND n.label = coalesce(chart.natureza, '')
    LEFT JOIN member_by_label d ON d.dimensao = 'detalhe' AND d.label = coalesce(chart.detalhe, '')
    LEFT JOIN member_by_label a ON a.dimensao = 'conta' AND a.label = upper(e.conta)
    LEFT JOIN city_by_name c ON c.folded = e.city_name
    LEFT JOIN current_versions v ON v.id_cidade = c.id
),
booked AS (
    SELECT * FROM ledger WHERE valor IS NOT NULL AND id_tempo IS NOT NULL
),
ledger_fates AS (
    SELECT *,
        id_cidade IS NULL
            AND city_name IN ('CONGONHAL', 'SAO TOME DAS LETRAS', 'CAXAMBU', 'AXIS TELECOM')
            AS dropped,
        list_count([id_tempo, id_item, id_natureza, id_detalhe, id_conta, id_regcid]) = 6
            AND (total_re IS NULL OR valor IS NOT NULL) AS sound
    FROM ledger
),
ledger_fact AS (
    SELECT arquivo, linha, id_tempo, id_item, id_natureza, id_detalhe, id_conta, id_regcid, valor,
        bool_and(sound) OVER (PARTITION BY arquivo) AS loaded
    FROM ledger_fates WHERE NOT dropped
),
ledger_as_of AS (
    SELECT e.*, count(v.id_regcid) OVER (PARTITION BY arquivo, linha) AS valid_versions,
        v.id_regcid AS version_then, v.id_regional AS region_then
    FROM ledger e
    LEFT JOIN dim_regional_cidade v ON v.id_cidade = e.id_cidade
        AND e.data BETWEEN v.vigente_de AND coalesce(v.vigente_ate, 'infinity'::DATE)
    QUALIFY row_number() OVER (
        PARTITION BY arquivo, linha ORDER BY v.vigente_de DESC, v.id_regcid DESC) = 1
),
budget_variances AS (
    SELECT mes, id_item, id_regional,
        coalesce(sum(valor), 0)::DECIMAL(24,2) AS actual,
        coalesce(sum(valor_orcado), 0)::DECIMAL(24,2) AS budget,
        (actual - budget)::DECIMAL(24,2) AS variance
    FROM (
        SELECT mes, id_item, id_regional, valor FROM booked
        UNION ALL BY NAME
        SELECT * REPLACE (date_trunc('month', mes)::DATE AS mes) FROM orcamento
    )
    WHERE mes IS NOT NULL
    GROUP BY mes, id_item, id_regional
),
calendar_months AS (
    SELECT t, (DATE '2022-01-01' + to_months(t::INT))::DATE AS mes FROM range(60) months(t)
),
city_series AS (
    SELECT id_item, id_cidade, t, mes, coalesce(valor, 0)::DECIMAL(24,2) AS valor
    FROM (
        SELECT DISTINCT id_item, id_cidade, unnest(range(48)) AS t FROM booked
        WHERE ano <= 2025 AND id_item IS NOT NULL AND id_cidade IS NOT NULL
    )
    JOIN calendar_months USING (t)
    LEFT JOIN (SELECT id_item, id_cidade, mes, sum(valor) AS valor FROM booked GROUP BY ALL)
        USING (id_item, id_cidade, mes)
),
region_lines AS (
    SELECT id_item, id_regional, t, coalesce(valor, 0)::DOUBLE AS y,
        regr_intercept(y, t) OVER (PARTITION BY id_item, id_regional) AS intercept,
        regr_slope(y, t) OVER (PARTITION BY id_item, id_regional) AS slope
    FROM (
        SELECT DISTINCT id_item, id_regional, unnest(range(48)) AS t FROM booked
        WHERE ano <= 2025 AND id_item IS NOT NULL AND id_regional IS NOT NULL
    )
    JOIN calendar_months USING (t)
    LEFT JOIN (SELECT id_item, id_regional, mes, sum(valor) AS valor FROM booked GROUP BY ALL)
        USING (id_item, id_regional, mes)
),
trend_forecasts AS (
    SELECT id_item, id_regional, make_date(2026, 1 + place, 1) AS mes, intercept, slope, seasonal,
        intercept + slope * (48 + place) + seasonal AS forecast
    FROM (
        SELECT id_item, id_regional, t % 12 AS place, min(intercept) AS intercept,
            min(slope) AS slope, avg(y - intercept - slope * t) AS seasonal
        FROM region_lines GROUP BY ALL
    )
),
typed_customers AS (
    SELECT *, if(length(regexp_replace(coalesce(cpf_cnpj, ''), '[^0-9]', '', 'g')) > 11,
        'CNPJ', 'CPF') AS tipo_documento
    FROM clientes
),
package_matches AS (
    SELECT p.*, k.id AS found_contract, r.id AS id_regional_crm, c.id AS id_cidade_crm,
        r.descricao AS regional, c.nomedacidade AS cidade,
        coalesce(u.tipo_documento, 'CPF') AS tipo_documento,
        coalesce(u.nome ILIKE '%MASTER%' OR u.nome ILIKE '%RBC%'
            OR c.nomedacidade ILIKE '%TESTE%', false) AS excluded
    FROM pacotesdiarios p
    LEFT JOIN contratos k ON p.idcontrato = k.id
    LEFT JOIN typed_customers u ON k.cidade = u.cidade AND k.codigodocliente = u.codigocliente
    LEFT JOIN cidade c ON k.cidade = c.codigodacidade
    LEFT JOIN regional r ON c.codigo_regional = r.codigo
    WHERE p.dataposicao IS NOT NULL
),
raw_customers AS (
    SELECT dataposicao AS data_posicao, id_regional_crm, id_cidade_crm, descricaosituacaocontrato,
        tipo_documento, regional, cidade, count(DISTINCT found_contract) AS contratos,
        sum(valorpacotedesconto)::DECIMAL(24,2) AS valor
    FROM package_matches WHERE NOT excluded GROUP BY ALL
),
statuses(situacao, active) AS (
    VALUES ('Aguardando Conexão', false), ('Cancelado', false), ('Conectado/Ativo', true),
        ('Conectado/Inadimplente Parcial', true), ('Conectado/Inadimplente Total', true),
        ('Inadimplente', true), ('Pausado', false)
),
staged_customers AS (
    SELECT data_posicao AS data, id_regional_crm, id_cidade_crm, tipo_documento, regional, cidade,
        sum(if(situacao IS NOT NULL, contratos, 0))::BIGINT AS qtde_contratos,
        sum(if(situacao = 'Aguardando Conexão', contratos, 0))::BIGINT AS aguardando_conexao,
        sum(if(situacao = 'Cancelado', contratos, 0))::BIGINT AS cancelado,
        sum(if(situacao = 'Conectado/Ativo', contratos, 0))::BIGINT AS conectado_ativo,
        sum(if(situacao = 'Conectado/Inadimplente Parcial', contratos, 0))::BIGINT
            AS conectado_inadimplente_parcial,
        sum(if(situacao = 'Conectado/Inadimplente Total', contratos, 0))::BIGINT
            AS conectado_inadimplente_total,
        sum(if(situacao = 'Inadimplente', contratos, 0))::BIGINT AS inadimplente,
        sum(if(situacao = 'Pausado', contratos, 0))::BIGINT AS pausado,
        sum(if(active, contratos, 0))::BIGINT AS total_clientes_ativos
    FROM raw_customers LEFT JOIN statuses ON situacao = descricaosituacaocontrato
    WHERE descricaosituacaocontrato IS NOT NULL
        AND regional NOT IN ('ALUGUEIS', 'AXIS', 'INATIVO')
        AND cidade NOT IN ('ALUGUEIS', 'AXIS TELECOM', 'SAO TOME DAS LETRAS')
    GROUP BY ALL
),
customer_fact AS (
    SELECT s.*,
        CASE WHEN year(data) BETWEEN 2022 AND 2026
            THEN strftime(data, '%Y%m%d')::BIGINT END AS id_tempo,
        r.id AS id_regional, c.id AS id_cidade,
        bool_and(list_count([id_tempo, r.id, c.id]) = 3) OVER (PARTITION BY data) AS loaded
    FROM staged_customers s
    LEFT JOIN warehouse_ids r ON r.dimensao = 'regional' AND r.id_crm = id_regional_crm
    LEFT JOIN warehouse_ids c ON c.dimensao = 'cidade' AND c.id_crm = id_cidade_crm
),
billable AS (
    SELECT *, date_trunc('month', d_datafaturamento)::DATE AS mes FROM docreceber
    WHERE d_datafaturamento IS NOT NULL
        AND coalesce(boletoequipamento, 0) = 0 AND coalesce(reparcelamento, 0) = 0
),
raw_revenue AS (
    SELECT mes, r.id AS id_regional_crm, c.id AS id_cidade_crm, tipo_documento,
        r.descricao AS regional, c.nomedacidade AS cidade, count(DISTINCT i.id) AS qtd_docs,
        sum(valordocumento)::DECIMAL(24,2) AS valor_total
    FROM billable i
    JOIN typed_customers u ON i.codigodacidade = u.cidade AND i.cliente = u.codigocliente
    JOIN cidade c ON i.codigodacidade = c.codigodacidade
    JOIN regional r ON c.codigo_regional = r.codigo
    GROUP BY ALL
),
revenue_fact AS (
    SELECT mes, id_regional_crm, id_cidade_crm, tipo_documento,
        CASE WHEN year(mes) BETWEEN 2022 AND 2026
            THEN strftime(mes, '%Y%m%d')::BIGINT END AS id_tempo,
        r.id AS id_regional, c.id AS id_cidade, qtd_docs, coalesce(valor_total, 0) AS valor_total,
        bool_and(list_count([id_tempo, r.id, c.id]) = 3) OVER (PARTITION BY mes) AS loaded
    FROM raw_revenue
    LEFT JOIN warehouse_ids r ON r.dimensao = 'regional' AND r.id_crm = id_regional_crm
    LEFT JOIN warehouse_ids c ON c.dimensao = 'cidade' AND c.id_crm = id_cidade_crm
),
snapshot_days AS (
    SELECT data, lag(data) OVER (ORDER BY data) AS previous_day,
        lead(data) OVER (ORDER BY data) AS next_day, row_number() OVER (ORDER BY data) AS number
    FROM (SELECT DISTINCT dataposicao AS data FROM pacotesdiarios WHERE dataposicao IS NOT NULL)
),
closing_days AS (
    SELECT date_trunc('month', data)::DATE AS mes, max(data) AS data, count(*) AS snapshots
    FROM snapshot_days GROUP BY 1
),
monthly_steps AS (
    SELECT later.mes, earlier.data AS previous_day, later.data
    FROM closing_days earlier JOIN closing_days later ON later.mes = earlier.mes + INTERVAL 1 MONTH
),
positions AS (
    SELECT * FROM (
        SELECT idcontrato, dataposicao AS data, min(situacao) AS situacao,
            coalesce(sum(valorpacotedesconto), 0)::DECIMAL(24,2) AS valor,
            bool_or(active) AS any_active
        FROM pacotesdiarios JOIN statuses ON situacao = descricaosituacaocontrato
        WHERE idcontrato IS NOT NULL AND dataposicao IS NOT NULL
        GROUP BY 1, 2
    ) JOIN statuses USING (situacao)
)
