"""Excel workbook source, parallelized by file.

Each file is a row with ``arquivo`` (the file name) and ``recebido_em``, plus either ``conteudo``
(inline content) or ``pasta`` (the directory) and ``bytes``. A file given by path is opened only by
the task that decodes it, so its content is never shuffled and a read error affects only that file.

A workbook is a zip archive and is not splittable, but the format limits a sheet to about a
million rows, which bounds memory use per task.
"""

import sys
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import cache, partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from tallyhouse.operators.checks import observe_metrics
from tallyhouse.operators.joins import estimate_source_bytes
from tallyhouse.sources import storage, xlsx

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_TASK = 4 << 20
TASKS_PER_CORE = 16
ROWS_PER_BATCH = 10_000

FILE_LISTING_SCHEMA = (
    "arquivo string, recebido_em timestamp_ntz, pasta string, bytes bigint"
)

_FILE_LISTING_ARROW_TYPE = pa.struct(
    {
        "arquivo": pa.string(),
        "recebido_em": pa.timestamp("us"),
        "pasta": pa.string(),
        "bytes": pa.int64(),
    }
)
_SHEET_ROW_SCHEMA = (
    "arquivo string, linha bigint, cells map<string,string>, missing string,"
    " bytes bigint, data_rows bigint, error string"
)
_SHEET_ROW_ARROW_TYPE = pa.struct(
    {
        "arquivo": pa.string(),
        "linha": pa.int64(),
        "cells": pa.map_(pa.string(), pa.string()),
        "missing": pa.string(),
        "bytes": pa.int64(),
        "data_rows": pa.int64(),
        "error": pa.string(),
    }
)


def has_extension(extension: str) -> Column:
    """Return whether the lowercased file name ends with ``extension``."""
    return lower("arquivo").endswith(extension)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files in a directory non-recursively, or the single file at ``path``.

    Files are not filtered by name or size. The listing runs on an executor and is recomputed
    for each action on the result.
    """
    storage.require_path(spark, path, "the inbox")
    location = storage.qualify_path(spark, path).replace("s3a:", "s3:", 1)

    def list_on_executor(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_file_system(location)
        directory, infos = location.rpartition("/")[0], [
            file_system.get_file_info(root)
        ]
        if not infos[0].is_file:
            directory, infos = location, file_system.get_file_info(
                fs.FileSelector(root)
            )
        rows = (
            (info.base_name, info.mtime, directory, info.size)
            for info in infos
            if info.is_file
        )
        return _to_record_batches(rows, _FILE_LISTING_ARROW_TYPE)

    return spark.range(1, numPartitions=1).mapInArrow(
        list_on_executor, FILE_LISTING_SCHEMA
    )


def decode(
    files: DataFrame,
    wanted: Collection[str] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Decode the first sheet of each ``.xlsx`` file, using row 1 as the header.

    Each data row has ``arquivo``, ``linha``, its non-empty ``cells`` for the ``wanted`` headers
    (all by default), and the ``required`` headers that are ``missing``. Each file also produces
    one summary row with a null ``linha``, the headers as the keys of ``cells``, its ``bytes``,
    its ``data_rows`` and any ``error``. A file that fails to decode produces only that row.

    Decoding costs far more than shuffling, so files are repartitioned first to balance the load.
    """
    if "conteudo" in files.columns:
        total_bytes = estimate_source_bytes(files)
    else:
        files, observation = observe_metrics(files, size=F.sum("bytes"))
        files = storage.materialize(files)
        total_bytes = observation.get["size"] or 0
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, min(total_bytes // BYTES_PER_TASK, parallelism * TASKS_PER_CORE)
    )
    decoder = partial(
        _decode_batches, wanted=wanted and set(wanted), required=list(required)
    )
    return (
        files.drop("recebido_em")
        .repartition(num_tasks, "arquivo")
        .mapInArrow(decoder, _SHEET_ROW_SCHEMA)
    )


def get_file_outcomes(decoded: DataFrame) -> DataFrame:
    """Return one row per file with its validation outcome and an explanatory message."""
    missing = col("missing")
    rules = [
        (has_extension(".xls"), "unsupported", lit("save this file as .xlsx")),
        (~has_extension(".xlsx"), "ignored", lit("not a workbook")),
        (col("bytes") == 0, "unreadable", lit("the file is empty")),
        (isnotnull("error"), "unreadable", col("error")),
        (missing != "", "missing_columns", concat(lit("row 1 lacks "), missing)),
        (col("data_rows") == 0, "no_rows", lit("there is nothing below the header")),
        (lit(True), "ok", lit("ready to load")),
    ]
    first_match = coalesce(
        *[
            when(
                condition,
                struct(lit(outcome).alias("outcome"), message.alias("message")),
            )
            for condition, outcome, message in rules
        ]
    )
    return (
        decoded.filter("linha IS NULL")
        .withColumn("finding", first_match)
        .select(
            "arquivo",
            "finding.outcome",
            "data_rows",
            "missing",
            "bytes",
            "finding.message",
        )
    )


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(location, safe="/:@"))


def _to_record_batches(
    rows: Iterator[tuple], row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    wanted: Collection[str] | None,
    required: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    resolve_fs = cache(_resolve_file_system)
    files = (file.as_py() for batch in batches for file in batch.to_struct_array())
    rows = (
        row
        for file in files
        for row in _decode_file(file, resolve_fs, wanted, required)
    )
    return _to_record_batches(rows, _SHEET_ROW_ARROW_TYPE)


def _read_file_bytes(
    file: dict, resolve_fs: Callable[[str], tuple[fs.FileSystem, str]]
) -> bytes:
    if "conteudo" in file:
        return file["conteudo"]
    file_system, root = resolve_fs(file["pasta"])
    with file_system.open_input_file(f"{root}/{file['arquivo']}") as input_file:
        return input_file.read()


def _decode_file(
    file: dict,
    resolve_fs: Callable,
    wanted: Collection[str] | None,
    required: Sequence[str],
) -> Iterator[tuple]:
    name = file["arquivo"]
    size = file["bytes"] if "bytes" in file else len(file["conteudo"])
    if not name.lower().endswith(".xlsx"):
        yield name, None, None, None, size, None, None
        return
    try:
        rows = dict(xlsx.iter_sheet_rows(_read_file_bytes(file, resolve_fs)))
    except (MemoryError, SystemError):
        raise
    except Exception as error:
        # Catch broadly: a corrupt file can raise many kinds of I/O, zip, zlib, XML or lookup error.
        yield name, None, None, None, size, None, f"{type(error).__name__}: {error}"
        return
    columns: dict[str, int] = {}
    for column, header in sorted(rows.pop(1, {}).items()):
        if wanted is None or header in wanted:
            columns.setdefault(header, column)
    missing = ",".join(header for header in required if header not in columns)
    yield name, None, [(header, None) for header in columns], missing, size, len(
        rows
    ), None
    headers = {column: header for header, column in columns.items()}
    for row_number, cells in rows.items():
        fields = [
            (headers[column], text)
            for column, text in cells.items()
            if column in headers
        ]
        yield name, row_number, fields, missing, None, None, None
