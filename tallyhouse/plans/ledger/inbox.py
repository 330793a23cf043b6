"""Jobs that ingest ledger workbooks from the inbox.

Each job reads the files in the ``inbox`` directory or, if none is given, the files archived in the
source table ``planilhas``.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tallyhouse import rules
from tallyhouse.operators.checks import observe_metrics
from tallyhouse.operators.consolidate import (
    consolidate,
    describe_columns,
    with_distinct_counts,
    expand_map_columns,
)
from tallyhouse.plans.ledger.fact import load_entries
from tallyhouse.session import run_concurrently
from tallyhouse.sources import workbooks
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import Workspace

log = logging.getLogger(__name__)

ENTRY_COLUMNS = ("arquivo", "linha", *rules.LEDGER_HEADERS.values())
MAX_LOGGED_FILES = 20
CONSOLIDATED_TABLE = "processed/planilhas_consolidadas"


def _list_inbox_files(workspace: Workspace, inbox: str | None) -> DataFrame:
    if inbox is None:
        return workspace.read("planilhas")
    return workbooks.list_files(workspace.spark, str(inbox))


def extract_sheet_entries(decoded: DataFrame) -> DataFrame:
    """Extract data rows as entries; ``complete`` is true if the file has all required columns."""
    entry_columns = [
        col("cells")[header].alias(column)
        for header, column in rules.LEDGER_HEADERS.items()
    ]
    is_complete = col("missing") == ""
    return decoded.filter("linha IS NOT NULL").select(
        "arquivo", "linha", *entry_columns, is_complete.alias("complete")
    )


def _decode_ledger(files: DataFrame) -> DataFrame:
    return workbooks.decode(files, rules.LEDGER_HEADERS, rules.REQUIRED_HEADERS)


def _report_outcomes(decoded: DataFrame, report_table: Table) -> None:
    is_skipped = ~col("outcome").isin("ok", "no_rows")
    outcomes, observation = observe_metrics(
        workbooks.get_file_outcomes(decoded), skipped=count_if(is_skipped)
    )
    report = report_table.replace(outcomes)
    metrics = observation.get
    if not metrics["rows"]:
        log.warning("the inbox is empty")
    if metrics["skipped"]:
        log.warning(
            "%(skipped)d of %(rows)d files cannot be loaded, among them:", metrics
        )
        for file in report.filter(is_skipped).orderBy("arquivo").take(MAX_LOGGED_FILES):
            log.warning("%s: %s (%s)", file.arquivo, file.outcome, file.message)
        log.warning("all of them are listed in %s", report_table.path)


def stage_workbooks(
    files: DataFrame, staging_table: Table, report_table: Table
) -> DataFrame:
    """Decode files once, write their rows and each file's outcome, and return the staged rows."""
    decoded = materialize(_decode_ledger(files))
    staged, _ = run_concurrently(
        files.sparkSession,
        lambda: staging_table.replace(extract_sheet_entries(decoded)),
        lambda: _report_outcomes(decoded, report_table),
    )
    return staged


def _stage_inbox(workspace: Workspace, inbox: str | None) -> DataFrame:
    return stage_workbooks(
        _list_inbox_files(workspace, inbox),
        workspace.table("staging/planilhas"),
        workspace.table("reports/workbook_intake"),
    )


def workbook_ingest(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Stage the rows of all readable workbooks, aligned by header, with cell values as strings.

    An invalid file is skipped without failing the job and listed in ``reports/workbook_intake``.
    """
    return _stage_inbox(Workspace(spark, source, warehouse), inbox).select(
        *ENTRY_COLUMNS
    )


def workbook_intake_report(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Report whether each inbox file can be loaded and which required columns are missing."""
    files = _list_inbox_files(Workspace(spark, source, warehouse), inbox)
    return workbooks.get_file_outcomes(_decode_ledger(files))


def ledger_workbooks_to_fact(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Run the ledger pipeline end to end, from workbook files to ``fato_dre``.

    Unreadable files and workbooks without the required columns are reported and skipped. The
    rest are validated and appended as in ``ledger_fact_load``, with the same output columns.
    """
    workspace = Workspace(spark, source, warehouse)
    return load_entries(_stage_inbox(workspace, inbox).filter("complete"), workspace)


def workbook_consolidate(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Union workbooks with different schemas into one typed table and profile its columns.

    The table has one map column per data type, so it supports any number of headers;
    :func:`read_consolidated` expands it to one column per header. The output is Parquet and only
    ``.xlsx`` files are read, so the job never ingests its own output.
    """
    workspace = Workspace(spark, source, warehouse)
    decoded = materialize(workbooks.decode(_list_inbox_files(workspace, inbox)))
    column_profiles = workspace.table(f"{CONSOLIDATED_TABLE}_colunas").replace(
        describe_columns(decoded)
    )
    workspace.table(CONSOLIDATED_TABLE).replace(consolidate(decoded, column_profiles))
    return with_distinct_counts(decoded, column_profiles).select(
        "header", "inferred_type", "workbooks", "row_count", "filled", "distinct_values"
    )


def read_consolidated(
    spark: SparkSession, warehouse: str, headers: Collection[str] | None = None
) -> DataFrame:
    """Read the consolidated table with one typed column per requested header (default: all)."""
    column_profiles = spark.read.parquet(f"{warehouse}/{CONSOLIDATED_TABLE}_colunas")
    selected = (
        column_profiles
        if headers is None
        else column_profiles.filter(col("header").isin(*headers))
    )
    column_types = dict(selected.select("header", "inferred_type").collect())
    return expand_map_columns(
        spark.read.parquet(f"{warehouse}/{CONSOLIDATED_TABLE}"), column_types
    )
