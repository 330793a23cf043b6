"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.joins import estimate_source_bytes
from tallyhouse.session import setting
from tallyhouse.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BYTES_PER_CORE = 4 << 20
# Use several slices per shuffle partition to reduce skew from hash collisions.
SLICES_PER_PARTITION = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def tokenize(text: ColumnOrName) -> Column:
    """Extract lowercase alphanumeric tokens. Null yields an empty array."""
    return regexp_extract_all(lower(empty_if_null(text)), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return get(transform(array(value), body), 0)


def null_safe_key(value: ColumnOrName) -> Column:
    """Build a join key on which null matches only null."""
    return empty_if_null(concat(lit("="), value))


def nest_row(
    rows: DataFrame, carry: Sequence[str] | None = None, **extra_cols: Column
) -> DataFrame:
    """Nest the ``carry`` columns (default: all) in a ``row`` struct alongside ``extra_cols``."""
    row = struct(*(carry or ["*"])).alias("row")
    return rows.select(
        row, *[column.alias(name) for name, column in extra_cols.items()]
    )


def unnest_row(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    field_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in field_names], *extra_cols
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct expression as top-level columns."""
    expanded_df = nest_row(rows, found=struct_col).select("row", "found.*")
    return unnest_row(expanded_df, *expanded_df.columns[1:])


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a DataFrame whose source is too small to provide a split for every core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimate_source_bytes(rows) < cores * BYTES_PER_CORE
        else rows
    )


def slice_count(rows: DataFrame) -> int:
    """Return the number of slices needed to fill the shuffle partitions evenly."""
    return SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def hash_slice(hash_col: ColumnOrName, num_slices: Column | int) -> Column:
    """Map a 64-bit hash uniformly to an index in ``[0, num_slices)``, preserving hash order."""
    return shiftright((shiftright(hash_col, 33) + (1 << 30)) * num_slices, 31)


def checkpoint_and_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, then delete its shuffle files."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        return materialize(rows)
