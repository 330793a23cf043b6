WITH monthly AS (
    SELECT mes, id_regional,
        sum(if(natureza = 'RECEITA', valor, 0))::DECIMAL(24,2) AS receita,
        sum(if(natureza = 'DEDUÇÃO', valor, 0))::DECIMAL(24,2) AS deducao,
        sum(if(natureza = 'CUSTO', valor, 0))::DECIMAL(24,2) AS custo,
        sum(if(natureza = 'DESPESA', valor, 0))::DECIMAL(24,2) AS despesa,
        (sum(valor) - receita - deducao - custo - despesa)::DECIMAL(24,2) AS outros,
        sum(valor)::DECIMAL(24,2) AS resultado,
        CASE WHEN receita + deducao > 0 THEN resultado::DOUBLE / (receita + deducao) END AS margin
    FROM booked GROUP BY mes, id_regional
)
SELECT this.*,
    sum(this.resultado) OVER (PARTITION BY this.id_regional, year(this.mes) ORDER BY this.mes)
        ::DECIMAL(24,2) AS resultado_ytd,
    earlier.resultado AS resultado_prior_year
FROM monthly this
LEFT JOIN monthly earlier ON earlier.id_regional IS NOT DISTINCT FROM this.id_regional
    AND earlier.mes + INTERVAL 12 MONTH = this.mes
