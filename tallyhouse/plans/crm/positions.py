"""Contract positions: the status and value of a contract on a snapshot date.

A position aggregates a contract's packages with a known status on one date. Its status is the
package status listed first in ``rules.STATUSES``, and its value is the sum of the package prices.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    posexplode,
)

from tallyhouse import rules
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import total
from tallyhouse.operators import idsets
from tallyhouse.operators.columns import create_literal_df
from tallyhouse.operators.filters import in_dates, collect_distinct_dates
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.periods import months_between
from tallyhouse.plans.crm.links import STATUS_COLUMN


@dataclass(frozen=True)
class SnapshotCalendar:
    """The distinct CRM snapshot dates, in ascending order."""

    days: tuple[date, ...]

    @classmethod
    def of(cls, packages: DataFrame) -> "SnapshotCalendar":
        """Collect the snapshot dates, scanning only the date column."""
        return cls(tuple(collect_distinct_dates(packages, "dataposicao")))

    @property
    def closing_days(self) -> list[date]:
        """The last snapshot date of each month."""
        return list({day.replace(day=1): day for day in self.days}.values())

    @property
    def monthly_steps(self) -> list[tuple[date, date]]:
        """Pairs of closing dates for consecutive calendar months."""
        return [
            pair for pair in pairwise(self.closing_days) if months_between(*pair) == 1
        ]


def filter_by_snapshot_dates(packages: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter packages by snapshot date, using literals to enable file and row group pruning."""
    return packages.filter(in_dates("dataposicao", days))


def status_rank(status_column: str) -> Column:
    """Return the zero-based index of a known status in ``rules.STATUSES``."""
    return (array_position(lit(list(rules.STATUSES)), col(status_column)) - 1).cast(
        "int"
    )


def status_name(rank: Column | str) -> Column:
    """Return the status at index ``rank`` in ``rules.STATUSES``, or null if out of range."""
    return get(lit(list(rules.STATUSES)), rank)


def is_active(rank: Column) -> Column:
    """Check whether the status at index ``rank`` in ``rules.STATUSES`` is active."""
    return rank.isin([rules.STATUSES.index(status) for status in rules.ACTIVE_STATUSES])


def get_position_packages(packages: DataFrame) -> DataFrame:
    """Return packages with a date, contract id and known status, adding the status ``rank``."""
    non_null = packages.filter("dataposicao IS NOT NULL AND idcontrato IS NOT NULL")
    return non_null.filter(col(STATUS_COLUMN).isin(*rules.STATUSES)).withColumn(
        "rank", status_rank(STATUS_COLUMN)
    )


def get_active_positions(packages: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return the value (``valor``) and month (``mes``) of active positions on the given dates."""
    return (
        get_position_packages(filter_by_snapshot_dates(packages, days))
        .groupBy("idcontrato", "dataposicao")
        .agg(F.min("rank").alias("rank"), total("valorpacotedesconto").alias("valor"))
        .filter(is_active(col("rank")))
        .select("idcontrato", month_start("dataposicao").alias("mes"), "valor")
    )


def build_position_bitmaps(packages: DataFrame) -> DataFrame:
    """Build ``by_status``, an array of status bitmaps in rank order, per date and contract block."""
    ranks = range(len(rules.STATUSES))
    bitmasks = get_position_packages(packages).withColumn(
        "bit", idsets.id_bitmask("idcontrato")
    )
    bitmaps = bitmasks.groupBy("dataposicao", idsets.bitmap_block("idcontrato")).agg(
        *[expr(f"bit_or(if(rank = {rank}, bit, 0L)) AS seen_{rank}") for rank in ranks]
    )
    by_status, assigned_mask = [], lit(0)
    for rank in ranks:
        bitmap = col(f"seen_{rank}")
        by_status.append(idsets.bitmap_difference(bitmap, assigned_mask))
        assigned_mask = assigned_mask.bitwiseOR(bitmap)
    return bitmaps.select("dataposicao", "block", array(*by_status).alias("by_status"))


def build_status_bitmaps(packages: DataFrame) -> DataFrame:
    """Build the non-empty ``members`` bitmaps per date, contract block and status ``rank``."""
    exploded = posexplode("by_status").alias("rank", "members")
    return (
        build_position_bitmaps(packages)
        .select("dataposicao", "block", exploded)
        .filter("members != 0")
    )


def _append_absent_bitmap(bitmaps_column: str) -> Column:
    """Append a bitmap of ids with no status, treating a missing block's bitmaps as empty."""
    bitmaps = [
        coalesce(get(bitmaps_column, rank), lit(0))
        for rank in range(len(rules.STATUSES))
    ]
    return array(
        *bitmaps,
        bitwise_not(reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), bitmaps)),
    )


def count_status_transitions(
    packages: DataFrame, date_pairs: list[tuple[date, date]]
) -> DataFrame:
    """Count ``contracts`` per status transition for each (``previous_day``, ``data``) date pair.

    ``from_status`` or ``to_status`` is null if the contract has no position on that date.
    Contracts are compared as bitmap blocks, which avoids shuffling individual contract rows.
    """
    mapping_rows = [(day, *pair, day == pair[1]) for pair in date_pairs for day in pair]
    schema = "dataposicao date, previous_day date, data date, later boolean"
    date_mapping = create_literal_df(packages.sparkSession, mapping_rows, schema)
    snapshots = filter_by_snapshot_dates(
        packages, (day for pair in date_pairs for day in pair)
    )
    paired = (
        build_position_bitmaps(snapshots)
        .join(broadcast_if_small(date_mapping), "dataposicao")
        .groupBy("previous_day", "data", "block")
        .agg(
            expr("max(if(later, NULL, by_status)) AS earlier_sets"),
            expr("max(if(later, by_status, NULL)) AS later_sets"),
        )
    )
    transition_count = bit_count(col("leaving").bitwiseAND(col("arriving")))
    return (
        paired.withColumn("later_sets", _append_absent_bitmap("later_sets"))
        .select(
            "*",
            posexplode(_append_absent_bitmap("earlier_sets")).alias(
                "from_rank", "leaving"
            ),
        )
        .filter("leaving != 0")
        .select("*", posexplode("later_sets").alias("to_rank", "arriving"))
        .filter(
            (transition_count > 0)
            & (least("from_rank", "to_rank") < len(rules.STATUSES))
        )
        .groupBy("previous_day", "data", "from_rank", "to_rank")
        .agg(F.sum(transition_count).alias("contracts"))
        .select(
            "data",
            status_name("from_rank").alias("from_status"),
            status_name("to_rank").alias("to_status"),
            "previous_day",
            "contracts",
        )
    )
