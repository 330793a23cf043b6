WITH monthly AS (
    SELECT mes, id_regional_crm, tipo_documento,
        sum(if(s.data = c.data, total_clientes_ativos, 0))::BIGINT AS closing_active,
        sum(total_clientes_ativos) / min(snapshots) AS average_active,
        sum(if(s.data = c.data, total_clientes_ativos - conectado_ativo, 0)) AS overdue
    FROM staged_customers s JOIN closing_days c ON c.mes = date_trunc('month', s.data) GROUP BY ALL
)
SELECT this.* EXCLUDE (overdue), this.closing_active - earlier.closing_active AS net_change,
    this.overdue / nullif(this.closing_active, 0) AS overdue_share
FROM monthly this
LEFT JOIN monthly earlier ON earlier.id_regional_crm = this.id_regional_crm
    AND earlier.tipo_documento = this.tipo_documento AND earlier.mes + INTERVAL 1 MONTH = this.mes
