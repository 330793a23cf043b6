"""Arithmetic on short numeric arrays. Terms are added in order, so results are deterministic."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    sequence,
    size,
    transform,
    try_divide,
)

from tallyhouse.functions import ColumnOrName


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of the elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of the elements, or null for an empty array."""
    return try_divide(array_sum(values), size(values))


def array_sum_by(
    values: ColumnOrName, func: Callable[[Column, Column], Column]
) -> Column:
    """Return the sum of ``func(value, index)`` over the elements."""
    return array_sum(transform(values, func))


def seasonal_means(values: ColumnOrName, season_length: int) -> Column:
    """Return the mean of the elements at each position in the seasonal cycle."""
    return transform(
        sequence(lit(0), lit(season_length - 1)),
        lambda position: array_mean(
            transform(
                sequence(position, size(values) - 1, lit(season_length)),
                lambda index: get(values, index),
            )
        ),
    )
