"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.columns import create_literal_df

LONG_DOCUMENT_WORDS = 60_000
# Column names that the operators use internally, plus a dotted name that needs quoting.
COLLIDING_COLUMNS = "row slice order origin serial node root seed place found host id_key _salt a.b".split()


def prose(
    seed: object, count: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(count)
    )


def replace_words(text: str, positions: Iterable[int], prefix: object = "x") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")


# Null, empty, blank and very long texts, a null id, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, prose("long", LONG_DOCUMENT_WORDS)),
    (5, prose("twice", 80)),
    (5, prose("twice", 80)),
    (5, prose("other", 80)),
    (None, prose("nameless", 80)),
]


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*COLLIDING_COLUMNS, *output_columns], lit("mine"))
    )


def make_edge_case_documents(spark: SparkSession, *output_columns: str) -> DataFrame:
    return with_colliding_columns(documents(spark, EDGE_CASE_ROWS), *output_columns)


def check_and_collect(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the colliding columns are preserved and return ``columns`` as sorted tuples."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    projected_rows = [tuple(row[name] for name in columns) for row in rows]
    return sorted(
        projected_rows, key=lambda row: [(value is None, value) for value in row]
    )
