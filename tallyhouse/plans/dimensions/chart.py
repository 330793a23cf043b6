"""Ingest the chart of accounts from workbooks maintained by financial controllers."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyhouse import rules
from tallyhouse.errors import SchemaError, ValidationError
from tallyhouse.functions.text import tidy
from tallyhouse.sources import workbooks
from tallyhouse.sources.storage import materialize
from tallyhouse.workspace import Workspace

log = logging.getLogger(__name__)


def chart_workbook_import(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    workbook: str | None = None,
) -> DataFrame:
    """Publish the latest valid version of the chart of accounts for downstream jobs.

    Reads the file or directory given as ``workbook``, defaulting to the workbooks archived in the
    source table ``planilhas_plano``. Invalid files are reported in ``reports/chart_intake``. If no
    file is valid, the existing chart is retained, and an error is raised if ``workbook`` was given.

    Returns the rows of all valid versions: ``effective`` flags the last row per account in each
    file, and ``published`` flags the rows of the published version.
    """
    workspace = Workspace(spark, source, warehouse)
    headers = list(rules.CHART_HEADERS)
    if workbook is None:
        files = workspace.read("planilhas_plano")
    else:
        files = materialize(workbooks.list_files(spark, str(workbook)))
    decoded = materialize(workbooks.decode(files, headers, headers))
    report = workspace.table("reports/chart_intake")
    arrival_times = files.select("arquivo", "recebido_em")
    outcomes = workbooks.get_file_outcomes(decoded).join(arrival_times, "arquivo")
    sort_order = [col("outcome") != "ok", desc("recebido_em"), desc("arquivo")]
    latest = report.replace(outcomes).orderBy(*sort_order).first()
    selected_file = latest.arquivo if latest and latest.outcome == "ok" else None

    columns = [
        tidy(col("cells")[header]).alias(name)
        for header, name in rules.CHART_HEADERS.items()
    ]
    rows = decoded.filter("linha IS NOT NULL AND missing = ''").select(
        "arquivo", "linha", *columns
    )
    is_published = col("arquivo") == selected_file
    if selected_file:
        workspace.dimension("plano_contas").publish(
            rows.filter(is_published).drop("arquivo")
        )
    elif workbook is None:
        log.warning(
            "no usable chart of accounts, so the earlier one stays; see %s", report.path
        )
    else:
        error_cls = SchemaError if latest and latest.missing else ValidationError
        raise error_cls(
            f"{workbook} holds no usable chart: {latest.message if latest else 'no files'}"
        )
    last_row = F.max("linha").over(Window.partitionBy("arquivo", "conta"))
    return rows.withColumns(
        {"effective": col("linha") == last_row, "published": is_published}
    )
