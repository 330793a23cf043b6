"""Validate the corpus jobs on the sample tables against reference SQL and held-out labels."""

import hashlib
import re
import zlib

import duckdb
import pandas as pd
import pytest

from tallyhouse.llm import queries
from tests.support import assert_same_table


@pytest.fixture
def run(spark, data_dir):
    def run_and_join(job, table="documents", scale="sf0.01"):
        result_pdf = job(spark, data_dir / scale).toArrow().to_pandas()
        source_pdf = pd.read_parquet(data_dir / scale / f"{table}.parquet")
        return source_pdf.merge(
            result_pdf,
            on=source_pdf.columns[0],
            suffixes=("_given", ""),
            validate="1:1",
        )

    return run_and_join


def test_repeated_phrases_match_reference_sql(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PHRASES_SQL).to_arrow_table()
    assert_same_table(queries.repeated_phrases(spark, source_dir).toArrow(), expected)


def test_held_out_language_accuracy(run):
    result_pdf = run(queries.language_profiles)
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in result_pdf.doc_id
    ]
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() > 0.98


def test_held_out_toxicity_recall_and_false_positive_rate(run):
    held_out_pdf = run(queries.toxicity_scores, "labels", "sf0.1").query("held_out")
    assert held_out_pdf.query("toxic == 1").predicted.mean() > 0.85
    assert held_out_pdf.query("toxic == 0").predicted.mean() < 0.01


def test_quality_predictions_match_labels(run):
    result_pdf = run(queries.quality_votes, "labels").query("not base_failed")
    assert (result_pdf.kept == result_pdf.quality_given).mean() > 0.98


def test_secret_digests(run):
    result_pdf = run(queries.secret_spans)
    assert list(result_pdf.n_hex) == [
        len(re.findall("[0-9a-f]{24,}", text)) for text in result_pdf.text
    ]
    for row in result_pdf.itertuples():
        regex_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("model")
        )
        assert row.base_sha256 == hashlib.sha256(regex_spans.encode()).hexdigest()


def test_secret_spans_are_full_matches_sorted_by_start_offset(spark, tmp_path):
    # These credentials are fake test data.
    cases = {
        f"😀 API_Key' : \"{'ab' * 12}\"": (1, 0, 1, "assign:2:38,hex:14:38"),
        f"token=AKIA{'B' * 16} secret=short": (1, 1, 0, "assign:0:26,access:6:26"),
        f"{'0' * 23}apikey=abcdef": (1, 0, 1, "hex:0:24,assign:23:36"),
        None: (0, 0, 0, ""),
    }
    source_pdf = pd.DataFrame({"doc_id": range(len(cases)), "text": list(cases)})
    source_pdf.to_parquet(tmp_path / "documents.parquet")
    actual = sorted(queries.secret_spans(spark, tmp_path).collect())
    for row, (*counts, spans) in zip(actual, cases.values(), strict=True):
        assert row[1:6] == (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_shard_manifest(run):
    result_pdf = run(queries.jump_shards)
    assert list(result_pdf["size"]) == [
        len(text.encode()) + 16 for text in result_pdf.text
    ]
    assert list(result_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in result_pdf.text
    ]
    assert set(result_pdf.query("shard != grown_shard").grown_shard) == {
        queries.NUM_SHARDS
    }
