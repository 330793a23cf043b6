"""Run expensive text transformations once per distinct value instead of once per row.

Manually entered columns have low cardinality. Cleaning and resolving each value once leaves one
hash lookup per row, which is several times cheaper than regex matching and case conversion.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyhouse.functions.text import empty_if_null
from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.sources.storage import materialize


class DistinctValueLookup:
    """Lookup of derived attributes for each distinct value in a column, treating null as "".

    ``describe`` takes a DataFrame with a ``spelling`` column and must add the attributes without
    dropping or duplicating rows. ``meanings`` holds its materialized output for the distinct values.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        describe: Callable[[DataFrame], DataFrame],
        attributes: Sequence[str],
    ):
        self._column = column
        self._describe = describe
        self._attributes = attributes
        enriched = describe(get_distinct_values(rows, column))
        self.meanings = materialize(enriched.select("spelling", *attributes))

    def apply(self, rows: DataFrame) -> DataFrame:
        """Replace the column with its derived attributes.

        If the lookup is too large to broadcast, the attributes are computed per row, which is
        cheaper than a shuffle join.
        """
        keyed = rows.withColumn("spelling", empty_if_null(self._column)).drop(
            self._column
        )
        if fits_broadcast(self.meanings):
            enriched = keyed.join(broadcast(self.meanings), "spelling", "left")
        else:
            enriched = self._describe(keyed)
        other_columns = [name for name in rows.columns if name != self._column]
        return enriched.select(*other_columns, *self._attributes)


def get_distinct_values(rows: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values as ``spelling``, treating null as an empty string."""
    return rows.select(empty_if_null(column).alias("spelling")).distinct()
