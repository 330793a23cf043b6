"""Exact sets of integer ids, stored as bitmaps of 64 consecutive ids per row.

Each row has a ``block`` (the id divided by 64) and a ``members`` bitmap (one bit per id in the
block). Bitmaps are built with map-side partial aggregation: duplicate ids collapse before the
shuffle, and sequential ids shuffle up to 64 times fewer rows than a distinct count would.
Use bitwise AND for intersection and ``bit_count`` for cardinality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    shiftleft,
    shiftright,
)

_BLOCK_SHIFT = 6
_BIT_OFFSET_MASK = (1 << _BLOCK_SHIFT) - 1


def bitmap_block(id_column: str) -> Column:
    """Return the index of the block containing the id."""
    return shiftright(id_column, _BLOCK_SHIFT).alias("block")


def id_bitmask(id_column: str) -> Column:
    """Return a single-bit mask for the id's offset within its block."""
    bit_offset = col(id_column).bitwiseAND(_BIT_OFFSET_MASK).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)


def bitmap_difference(bitmap: Column, other: Column) -> Column:
    """Return the bits set in ``bitmap`` but not in ``other``."""
    return bitmap.bitwiseAND(bitwise_not(other))


def contains(bitmap: Column, id_column: str) -> Column:
    """Check whether the bitmap contains the id, which must belong to the same block."""
    return bitmap.bitwiseAND(id_bitmask(id_column)) != 0


def count_distinct_in_block(id_column: str) -> Column:
    """Count the distinct ids in a group confined to one block; null if there are none."""
    return bit_count(bit_or(id_bitmask(id_column)))


def build_bitmaps(rows: DataFrame, id_column: str, *by: str) -> DataFrame:
    """Aggregate non-null ids into one bitmap per group and block."""
    non_null = rows.filter(isnotnull(id_column))
    bitmap = bit_or(id_bitmask(id_column)).alias("members")
    return non_null.groupBy(*by, bitmap_block(id_column)).agg(bitmap)


def overlaps(bitmaps: DataFrame, group_bitmaps: DataFrame) -> DataFrame:
    """Return the intersection size, ``shared``, of each overlapping bitmap and group per block.

    If each id is in few groups, join fan-out per bitmap is at most a small multiple of 64 rows.
    """
    intersection_size = bit_count(col("members").bitwiseAND(col("_grouped")))
    joined = bitmaps.join(
        group_bitmaps.withColumnRenamed("members", "_grouped"), "block"
    )
    return (
        joined.withColumn("shared", intersection_size)
        .filter("shared > 0")
        .drop("members", "_grouped")
    )


def explode_bitmaps(df: DataFrame, bitmap: Column, id_column: str) -> DataFrame:
    """Explode each row into one row per id in ``bitmap``."""
    bits = df.withColumn("_bit", explode(sequence(lit(0), lit(_BIT_OFFSET_MASK))))
    set_bits = bits.filter(bit_get(bitmap, "_bit") == 1)
    member_id = shiftleft("block", _BLOCK_SHIFT) + col("_bit")
    return set_bits.withColumn(id_column, member_id).drop("_bit")
