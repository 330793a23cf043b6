"""From raw documents to shuffled training shards.

Each stage takes the Spark session, the previous stage's output and the source table directory.
Its result is written as Parquet to shared cluster storage and read back by the next stage, so
losing an executor only requires rerunning that executor's tasks.

All stages handle nulls in any column, empty and very long texts, duplicate rows and empty
input, and pass extra columns through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, read_table
from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity
from tallyhouse.session import build_session
from tallyhouse.sources.storage import new_scratch_path, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on ``sf_dir``. Null and empty texts are kept."""
    training_dfs = [read_table(spark, sf_dir, name) for name in ("documents", "labels")]
    return drop_toxic(docs, fit_toxicity(*training_dfs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights, dropping those with no words."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``. All rows are kept; duplicates share a shard."""
    return assign_shards(docs, NUM_SHARDS)


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, cleaning up scratch tables after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = new_scratch_path(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on a corpus directory and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.source), args.output)


if __name__ == "__main__":
    main()
