"""Markov chain projection of the status distribution of current contracts."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse import rules
from tallyhouse.operators import idsets
from tallyhouse.operators.columns import create_literal_df
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.plans.crm.links import select_contract_cities
from tallyhouse.plans.crm.positions import (
    SnapshotCalendar,
    filter_by_snapshot_dates,
    count_status_transitions,
    build_status_bitmaps,
)
from tallyhouse.workspace import Workspace

EXITED = "gone"
STATES = (*rules.STATUSES, EXITED)


def transition_matrix(transitions: DataFrame) -> np.ndarray:
    """Estimate monthly transition probabilities from each state (row) to each state (column).

    Transitions are aggregated in Spark, so only one count per state pair is collected. A state
    with no observed outgoing transitions is treated as absorbing.
    """
    grouped = transitions.filter("from_status IS NOT NULL").groupBy(
        "from_status", "to_status"
    )
    counts = np.zeros((len(STATES), len(STATES)))
    for from_status, to_status, contract_count in grouped.sum("contracts").collect():
        counts[STATES.index(from_status), STATES.index(to_status or EXITED)] = (
            contract_count
        )
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def contract_base_projection(
    spark: SparkSession, source: str, warehouse: str | None = None, *, horizon: int = 12
) -> DataFrame:
    """Project the monthly status distribution of each city's current contracts.

    Probabilities are estimated from transitions between consecutive closing dates, pooled across
    all months and cities. No contracts are added and ``gone`` is an absorbing state, so each
    city's total is constant.
    """
    workspace = Workspace(spark, source, warehouse)
    packages = workspace.read("pacotesdiarios")
    calendar = SnapshotCalendar.of(packages)
    monthly_matrix = transition_matrix(
        count_status_transitions(packages, calendar.monthly_steps)
    )
    probabilities = create_literal_df(
        spark,
        [
            (from_index, months_ahead, STATES[to_index], probability)
            for months_ahead in range(1, horizon + 1)
            for (from_index, to_index), probability in np.ndenumerate(
                np.linalg.matrix_power(monthly_matrix, months_ahead)
            )
        ],
        "rank int, months_ahead int, situacao string, probability double",
    )

    latest_bitmaps = build_status_bitmaps(
        filter_by_snapshot_dates(packages, calendar.days[-1:])
    )
    statuses = idsets.explode_bitmaps(latest_bitmaps, col("members"), "idcontrato")
    cities = select_contract_cities(workspace.read("contratos"))
    current_counts = (
        statuses.join(cities, "idcontrato", "left").groupBy("cidade", "rank").count()
    )
    return (
        current_counts.join(broadcast_if_small(probabilities), "rank")
        .groupBy("cidade", "months_ahead", "situacao")
        .agg(F.sum(col("count") * col("probability")).alias("expected"))
    )
