"""Read and write delimited UTF-8 dumps with a header, round-tripping text losslessly.

An empty field is null and ``""`` is an empty string. Quoted fields may contain line breaks, so
files are not splittable and reads are parallelized per file.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingInputError
from tallyhouse.operators.columns import resolve_columns
from tallyhouse.sources import storage
from tallyhouse.sources.schemas import to_ddl

CORRUPT_RECORD_COLUMN = "malformed_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_dump(
    df: DataFrame, path: str, separator: str = ";", rows_per_file: int = 500_000
) -> None:
    """Write a DataFrame to a new directory, in files small enough to be read back in parallel."""
    writer = df.write.options(
        **_CSV_OPTIONS, sep=separator, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, nullValue="", emptyValue='""', lineSep="\n")


def read_dump(
    spark: SparkSession,
    path: str,
    columns: dict[str, str],
    separator: str = ";",
    line_sep: str = "\n",
) -> DataFrame:
    """Read the declared columns from dump files that share one header, in any column order.

    Fails if a declared column is missing or headers differ between files. Records that do not
    match the schema are kept, with their raw text in ``malformed_record``.
    """
    first_file = storage.find_first_file(spark, path)
    if first_file is None:
        raise MissingInputError(f"there are no dump files in {path}")
    # Spark reads empty strings as null unless nullValue is a sentinel that never occurs.
    options = {
        **_CSV_OPTIONS,
        "sep": separator,
        "lineSep": line_sep,
        "nullValue": uuid.uuid4().hex,
    }
    header = spark.read.options(**options).csv(first_file).columns
    column_types = dict(
        zip(resolve_columns(header, columns, f"dump {path}"), columns.values())
    )
    schema = {name: column_types.get(name, "string") for name in header} | {
        CORRUPT_RECORD_COLUMN: "string"
    }
    df = spark.read.options(**options).csv(
        path,
        to_ddl(schema),
        multiLine=True,
        enforceSchema=False,
        # Left unset, this is the NUL character, which the parser then drops from quoted text.
        charToEscapeQuoteEscaping='"',
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    return df.select(*columns, CORRUPT_RECORD_COLUMN)
