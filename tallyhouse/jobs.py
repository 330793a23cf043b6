"""Registry of jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans import databases, refresh
from tallyhouse.plans.crm import customers, facts, revenue, snapshots
from tallyhouse.plans.dimensions import bridge, calendar, chart, members
from tallyhouse.plans.forecasting import (
    contract_base,
    series,
    smoothing,
    training,
    trend,
)
from tallyhouse.plans.ledger import dumps, fact, inbox, layers, star, upkeep
from tallyhouse.plans.quality import crm as crm_audits
from tallyhouse.plans.quality import ledger as ledger_audits
from tallyhouse.plans.quality import masterdata as masterdata_audits
from tallyhouse.plans.quality import sources as source_audits
from tallyhouse.plans.reports import (
    billing,
    budget,
    concentration,
    customer_base,
    estimates,
    statement,
)
from tallyhouse.streaming import crm as crm_streams
from tallyhouse.streaming import ledger as ledger_streams

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        refresh.warehouse_refresh,
        refresh.warehouse_daily_load,
        refresh.refused_load_replay,
        inbox.ledger_workbooks_to_fact,
        inbox.workbook_ingest,
        inbox.workbook_intake_report,
        inbox.workbook_consolidate,
        dumps.erp_dump_load,
        layers.ledger_clean,
        layers.ledger_classify,
        fact.ledger_fact_load,
        star.star_income_statement,
        star.ledger_fact_reclassify,
        upkeep.ledger_entry_upsert,
        upkeep.ledger_period_reload,
        upkeep.delivery_view_refresh,
        customers.customer_extract,
        customers.customer_status_pivot,
        customers.customer_standardize,
        revenue.revenue_extract,
        facts.customer_fact_load,
        facts.customer_fact_backfill,
        facts.revenue_fact_load,
        facts.revenue_fact_backfill,
        snapshots.latest_snapshot_read,
        snapshots.contract_status_history,
        databases.crm_database_extract,
        databases.crm_database_mirror,
        databases.fact_database_append,
        databases.crm_facts_database_append,
        calendar.calendar_dimension,
        chart.chart_workbook_import,
        members.label_dimension_upsert,
        members.geography_dimension_upsert,
        bridge.bridge_history_rebuild,
        bridge.bridge_version_merge,
        bridge.ledger_region_as_of,
        ledger_audits.ledger_load_gate,
        ledger_audits.ledger_reconciliation,
        ledger_audits.ledger_unmatched_values,
        ledger_audits.ledger_repeated_entries,
        ledger_audits.ledger_late_entries,
        ledger_audits.ledger_amount_outliers,
        ledger_audits.missing_accruals,
        masterdata_audits.lookup_key_uniqueness,
        masterdata_audits.chart_conflict_impact,
        masterdata_audits.city_alias_suggestions,
        masterdata_audits.bridge_validity_check,
        crm_audits.crm_orphan_check,
        crm_audits.customer_key_conflicts,
        crm_audits.status_domain_check,
        crm_audits.unmapped_keys_top,
        crm_audits.customer_stage_audit,
        crm_audits.revenue_leakage_audit,
        source_audits.period_coverage,
        source_audits.source_null_profile,
        statement.income_statement_rollup,
        statement.regional_statement,
        statement.region_restatement,
        budget.budget_vs_actual,
        budget.budget_variance_drivers,
        concentration.cost_pareto,
        concentration.cost_concentration,
        concentration.customer_revenue_pareto,
        billing.revenue_share,
        billing.billing_vs_ledger,
        billing.ledger_split_by_taxpayer,
        billing.contracted_vs_billed,
        customer_base.active_base_monthly,
        customer_base.status_transitions,
        customer_base.contract_cohort_retention,
        customer_base.recurring_value_movement,
        customer_base.city_unit_economics,
        estimates.approx_billed_customers,
        estimates.approx_invoice_quantiles,
        series.statement_features,
        trend.statement_trend_forecast,
        trend.statement_forecast_backtest,
        trend.forecast_vs_budget,
        smoothing.statement_smoothing_forecast,
        training.statement_model_retrain,
        training.statement_coherent_forecast,
        training.city_revenue_forecast,
        contract_base.contract_base_projection,
        ledger_streams.stream_ledger_load,
        ledger_streams.stream_workbook_inbox,
        ledger_streams.stream_budget_consumption,
        crm_streams.stream_monthly_revenue,
        crm_streams.stream_daily_status_counts,
        crm_streams.stream_contract_state,
    )
}
