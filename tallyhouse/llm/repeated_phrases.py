"""Remove passages that already occur in an earlier document, using Aho-Corasick automata.

Fingerprints only produce candidates (see :mod:`tallyhouse.llm.recurrences`). To verify one, its
text is extracted from the earlier document and sent to the shard where it was detected. Each shard
compiles its passages into automata and scans all of its documents for exact matches, so a hash
collision never causes a word to be removed.

A shard's automata contain only that shard's passages, so nothing that grows with the corpus is
broadcast, and the work is linear in the text size. Each passage is extracted once and distributed
by a salted join, so a document duplicated in every shard adds no extra load to its own shard.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, compress, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.frames import checkpoint_and_cleanup, ensure_parallelism, unnest_row
from tallyhouse.llm.hashing import ROW_BYTES, encode_utf8
from tallyhouse.llm.packs import partition_count
from tallyhouse.llm.recurrences import find_recurring_passages
from tallyhouse.operators.joins import salted_join

TEXT_BYTES_PER_SHARD = 2 << 20
SHARDS_PER_TASK = 8
WORDS_PER_AUTOMATON = 400_000
# Words are encoded as digits of this many bits, because a trie node scans its children linearly.
DIGIT_BITS = 5
_PASSAGE_KEY_COLUMNS = ["source_id", "source_variant", "source_start", "length"]
_PHRASES_SCHEMA = (
    "source_id long, source_variant short, source_start int, length int, phrase binary"
)
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<array<long>>, text string"


def remove_repeated_phrases(documents: DataFrame, window_size: int = 13) -> DataFrame:
    """Remove from ``text`` the words in any window that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, so the earliest document keeps a passage, including its own repeats of it.
    Retained words keep their trailing whitespace. Adds ``n_words``, ``n_removed`` and ``removed``,
    the zero-based [start, end) ranges of removed words.

    Null texts stay null and have no words, texts shorter than the window are unchanged, and long
    texts are searched in full. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. Rows with a null id have no ordering, so they are left
    unchanged and do not affect other rows. Empty input returns no rows.
    """
    other_cols = [name for name in documents.columns if name != "text"]
    texts = ensure_parallelism(documents).select(
        struct(*[f"`{name}`" for name in other_cols]).alias("row"),
        col("doc_id").cast("long"),
        shiftright(xxhash64("text"), 48).cast("short").alias("variant"),
        "text",
    )
    [total_bytes] = (
        documents.agg(F.sum(octet_length("text") + ROW_BYTES)).fillna(0).first()
    )
    num_tasks = partition_count(
        documents.sparkSession, total_bytes, TEXT_BYTES_PER_SHARD * SHARDS_PER_TASK
    )

    def compute_shard(id_col: str, variant_col: str) -> Column:
        return pmod(
            xxhash64(id_col, variant_col), lit(num_tasks * SHARDS_PER_TASK)
        ).cast("int")

    def group_by_shard(df: DataFrame):
        return df.repartitionById(num_tasks, "shard").groupBy("shard")

    candidates = find_recurring_passages(texts, window_size, total_bytes).withColumns(
        {
            "length": col("windows") + window_size - 1,
            "shard": compute_shard("doc_id", "variant"),
        }
    )
    requests = checkpoint_and_cleanup(
        candidates.select("shard", *_PASSAGE_KEY_COLUMNS).distinct()
    )
    source_passages = requests.select(
        *_PASSAGE_KEY_COLUMNS,
        compute_shard("source_id", "source_variant").alias("shard"),
    )
    sharded = group_by_shard(
        texts.withColumn("shard", compute_shard("doc_id", "variant"))
    )
    extracted = sharded.cogroup(
        group_by_shard(source_passages.distinct())
    ).applyInArrow(_extract_phrases, _PHRASES_SCHEMA)
    phrases = salted_join(requests, extracted, _PASSAGE_KEY_COLUMNS, "inner").select(
        "shard", "source_id", "phrase"
    )
    schema = StructType([texts.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    cleaned = sharded.cogroup(group_by_shard(phrases)).applyInArrow(
        _remove_phrases, schema
    )
    return unnest_row(cleaned, "text", "n_words", "n_removed", "removed")


def _extract_phrases(documents: pa.Table, passages: pa.Table) -> pa.Table:
    """Extract the requested passages from a shard's documents into a ``phrase`` column."""
    passages = passages.select(_PASSAGE_KEY_COLUMNS)
    spans_by_doc = {}
    for passage_index, (*doc_key, start, length) in enumerate(
        zip(*passages.to_pydict().values())
    ):
        spans_by_doc.setdefault(tuple(doc_key), []).append(
            (passage_index, start, start + length)
        )
    passage_indices, phrases = [], []
    doc_keys = zip(documents["doc_id"].to_pylist(), documents["variant"].to_pylist())
    for doc_key, text in dict.fromkeys(zip(doc_keys, encode_utf8(documents["text"]))):
        words = text.split() if doc_key in spans_by_doc else []
        for passage_index, start, end in spans_by_doc.get(doc_key, ()):
            if end <= len(words):
                passage_indices.append(passage_index)
                phrases.append(b" ".join(words[start:end]))
    matched_passages = passages.take(pa.array(passage_indices, pa.int64()))
    return matched_passages.append_column("phrase", pa.array(phrases, pa.binary()))


def _remove_phrases(documents: pa.Table, phrases: pa.Table) -> pa.Table:
    """Search a shard's documents for its phrases and remove matches that have an earlier source."""
    texts = encode_utf8(documents["text"])
    doc_ids = documents["doc_id"].to_pylist()
    tokenized = [text.split() for text in texts]
    removal_masks = [np.zeros(len(words), bool) for words in tokenized]
    earliest = phrases.group_by("phrase", use_threads=False).aggregate(
        [("source_id", "min")]
    )
    passages = [phrase.split() for phrase in earliest["phrase"].to_pylist()]
    source_ids = earliest["source_id_min"].to_pylist()
    for text_index, passage_index, end in find_occurrences(passages, tokenized):
        if (
            doc_ids[text_index] is not None
            and source_ids[passage_index] < doc_ids[text_index]
        ):
            removal_masks[text_index][end - len(passages[passage_index]) : end] = True

    cleaned_texts = documents["text"].to_pylist()
    removed_ranges = [[] for _ in texts]
    for text_index, is_removed in enumerate(removal_masks):
        if is_removed.any():
            cleaned_texts[text_index] = b"".join(
                compress(re.findall(rb"\S+\s*", texts[text_index]), ~is_removed)
            ).decode()
            boundaries = np.flatnonzero(np.diff(np.r_[False, is_removed, False]))
            removed_ranges[text_index] = boundaries.reshape(-1, 2).tolist()
    return pa.table(
        {
            "row": documents["row"],
            "n_words": pa.array(map(len, tokenized), pa.int64()),
            "n_removed": pa.array(map(np.count_nonzero, removal_masks), pa.int64()),
            "removed": pa.array(removed_ranges, pa.list_(pa.list_(pa.int64()))),
            "text": pa.array(cleaned_texts, pa.string()),
        }
    )


def find_occurrences(
    passages: Sequence[Sequence[bytes]], texts: Sequence[Sequence[bytes]]
) -> Iterator[tuple[int, int, int]]:
    """Yield (text index, passage index, exclusive end word offset) for every passage match.

    Each word is encoded as its id in the passages' vocabulary, using a separate alphabet for each
    digit position. Matches can therefore only start and end on word boundaries.
    """
    vocabulary = {
        word: word_id
        for word_id, word in enumerate(set(chain.from_iterable(passages)), start=1)
    }
    code_width = len(vocabulary).bit_length() // DIGIT_BITS + 1
    vocab_ids = np.arange(len(vocabulary) + 1)[:, None]
    positions = np.arange(code_width)
    digits = vocab_ids >> (DIGIT_BITS * positions) & (2**DIGIT_BITS - 1)
    codebook = (1 + (positions << DIGIT_BITS) + digits).astype(np.uint8)

    def encode_words(words: Sequence[bytes]) -> str:
        word_ids = np.fromiter(
            map(vocabulary.get, words, repeat(0)), np.int64, len(words)
        )
        return codebook.take(word_ids, axis=0).tobytes().decode("latin-1")

    encoded_texts = [encode_words(words) for words in texts] if passages else []
    automaton_ids = (
        np.cumsum([len(passage) for passage in passages]) // WORDS_PER_AUTOMATON
    )
    for automaton_id in np.unique(automaton_ids):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_index in np.flatnonzero(automaton_ids == automaton_id).tolist():
            automaton.add_word(encode_words(passages[passage_index]), passage_index)
        automaton.make_automaton()
        for text_index, encoded_text in enumerate(encoded_texts):
            for last_char_index, passage_index in automaton.iter(encoded_text):
                yield text_index, passage_index, (last_char_index + 1) // code_width
