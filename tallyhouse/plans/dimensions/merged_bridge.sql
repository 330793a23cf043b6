WITH assigned AS (
    SELECT city.id AS id_cidade, region.id AS id_regional
    FROM (
        SELECT c.id, min(r.id) AS region_id
        FROM cidade c JOIN regional r ON codigo_regional = codigo
        GROUP BY ALL HAVING count(*) = 1
    ) crm
    JOIN warehouse_ids city ON city.dimensao = 'cidade' AND city.id_crm = crm.id
    JOIN warehouse_ids region ON region.dimensao = 'regional' AND region.id_crm = region_id
    EXCEPT SELECT id_cidade, id_regional FROM current_versions
)
SELECT id_regcid, id_cidade, id_regional, if(closes, DATE '2025-12-31', vigente_ate),
    if(closes, false, flag_atual), if(closes, 'closed', 'kept')
FROM (
    SELECT *, flag_atual AND id_cidade IN (SELECT id_cidade FROM assigned) AS closes
    FROM dim_regional_cidade
)
UNION ALL SELECT NULL, *, NULL, true, 'opened' FROM assigned
