"""Ingestion of ledger entries from delimited ERP dumps."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from tallyhouse.operators.checks import observe_metrics
from tallyhouse.plans.ledger.entries import parse_entries
from tallyhouse.sources import delimited
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.workspace import Workspace

log = logging.getLogger(__name__)

DUMP_COLUMNS = {
    name: data_type
    for name, data_type in SCHEMAS["lancamentos"].items()
    if name != "recebido_em"
}
_RAW_COLUMNS = ("data_lancamento", "total_re")


def erp_dump_load(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    separator: str = ";",
    line_end: str = "\n",
) -> DataFrame:
    """Parse the ledger dumps in the directory ``source`` and stage valid and invalid rows separately.

    ``rejection`` is ``malformed`` (the record does not match the schema), ``bad_date``,
    ``bad_amount`` or null; a missing amount is allowed. The dump is parsed once and written to the
    ``outcome=accepted`` and ``outcome=rejected`` partitions of ``staging/erp``. Rejected rows keep
    the raw text that failed to parse.
    """
    workspace = Workspace(spark, source, warehouse)
    records = delimited.read_dump(
        spark, workspace.source, DUMP_COLUMNS, separator, line_end
    )
    rejection_reason = (
        when(isnotnull(delimited.CORRUPT_RECORD_COLUMN), "malformed")
        .when(isnull("data"), "bad_date")
        .when(isnotnull("total_re") & isnull("valor"), "bad_amount")
    )
    is_rejected = isnotnull("rejection")
    validated = (
        parse_entries(records)
        .withColumn("rejection", rejection_reason)
        .withColumns(
            {column: when(is_rejected, col(column)) for column in _RAW_COLUMNS}
        )
        .withColumn("outcome", when(is_rejected, "rejected").otherwise("accepted"))
    )
    observed, observation = observe_metrics(validated, rejected=count("rejection"))
    staged = workspace.table("staging/erp", "outcome").replace(observed)
    log.info("ERP dump: %(rows)d rows read, %(rejected)d rejected", observation.get)
    return staged.drop("outcome", delimited.CORRUPT_RECORD_COLUMN, *_RAW_COLUMNS)
