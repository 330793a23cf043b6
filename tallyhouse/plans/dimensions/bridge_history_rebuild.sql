WITH assignments AS (
    SELECT id_regcid, id_cidade, id_regional, vigente_de FROM dim_regional_cidade
    WHERE id_cidade IS NOT NULL AND id_regional IS NOT NULL AND vigente_de IS NOT NULL
    QUALIFY id_regcid = max(id_regcid) OVER (PARTITION BY id_cidade, vigente_de)
),
changes AS (
    SELECT * FROM assignments QUALIFY id_regional
        IS DISTINCT FROM lag(id_regional) OVER (PARTITION BY id_cidade ORDER BY vigente_de)
)
SELECT *, lead(vigente_de) OVER (PARTITION BY id_cidade ORDER BY vigente_de) - 1 AS vigente_ate,
    vigente_ate IS NULL AS flag_atual
FROM changes
