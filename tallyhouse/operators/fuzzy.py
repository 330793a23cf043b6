"""An exact edit-distance join that avoids a cross join.

If a target is split into ``d + 1`` segments, ``d`` edits leave at least one intact, shifted by at
most ``d`` positions. Joining on the segments therefore finds every match (Li, Deng, Wang and Feng,
"Pass-Join: A Partition-based Method for Similarity Joins", VLDB 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    levenshtein,
    lit,
    sequence,
    substring,
    when,
)

from tallyhouse.operators.joins import lookup_join


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _extract_segment(text_column: str, num_segments: int, shift: Column) -> Column:
    """Extract segment ``_number``, using the bounds for a target of ``_length`` plus ``shift``."""
    length = col("_length")
    segment_index = col("_number")
    start = floor(length * segment_index / num_segments).cast("int")
    end = floor(length * (segment_index + 1) / num_segments).cast("int")
    return when(
        start + shift >= 0, substring(text_column, start + shift + 1, end - start)
    )


def edit_distance_join(
    source_df: DataFrame,
    source_column: str,
    target_df: DataFrame,
    target_column: str,
    max_distance: int,
) -> DataFrame:
    """Return each distinct pair of rows within ``max_distance`` edits, with its ``distance``."""
    num_segments = max_distance + 1
    indexed = (
        target_df.withColumn("_length", F.length(target_column))
        .withColumn("_number", _explode_range(0, max_distance))
        .withColumn("_piece", _extract_segment(target_column, num_segments, lit(0)))
    )
    probes = (
        source_df.withColumn("_growth", _explode_range(-max_distance, max_distance))
        .withColumn("_length", F.length(source_column) + col("_growth"))
        .withColumn("_number", _explode_range(0, max_distance))
        .withColumn("_shift", _explode_range(-max_distance, max_distance))
        .withColumn(
            "_piece", _extract_segment(source_column, num_segments, col("_shift"))
        )
    )
    candidates = lookup_join(probes, indexed, ["_length", "_number", "_piece"], "inner")
    distance = levenshtein(source_column, target_column, max_distance).alias("distance")
    scored = candidates.select(*source_df.columns, *target_df.columns, distance)
    return scored.filter("distance >= 0").distinct()
