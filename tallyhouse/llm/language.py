"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar vector. An n-gram is encoded by binding its letter vectors:
rotating each by its position and multiplying them elementwise. Bundling (summing) a text's n-gram
vectors gives its profile, and bundling a language's profiles gives its prototype. A text is
assigned the language whose prototype has the highest cosine similarity to its profile.

Letter vectors are derived from code points, so tasks need no shared vocabulary. Prototypes are
integer sums over all labelled texts, so they do not depend on partitioning.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    exists,
    posexplode,
    sort_array,
    struct,
)

from tallyhouse.llm.frames import with_struct_fields, ensure_parallelism
from tallyhouse.llm.hashing import iter_chunk_slices

UNDETERMINED = "und"
# Three 21-bit code points pack into one 64-bit integer.
GRAM, CODE_POINT_BITS = 3, 21
CHUNK_BYTES = 192 << 10
NGRAMS_PER_MATMUL = 512
# Above any realistic language count; caps the prototypes that are collected and sent to tasks.
MAX_LANGUAGES = 10_000
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in code point order, each with an L2-normalized row in ``prototypes``."""

    languages: Sequence[str]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for chunk in iter_chunk_slices(texts, CHUNK_BYTES) if self.languages else ():
            group_ids = np.arange(chunk.stop - chunk.start)
            profiles = sum_ngram_profiles(
                texts[chunk], group_ids, self.prototypes.shape[1]
            )
            nonzero_rows = np.flatnonzero(profiles.any(axis=1))
            similarities = (
                _l2_normalize_rows(profiles[nonzero_rows]) @ self.prototypes.T
            )
            languages[chunk][nonzero_rows] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[chunk][nonzero_rows] = similarities.max(axis=1).clip(0, 1).round(9)
        fields = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def fit_language_model(labelled_df: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit one prototype per ``lang`` by summing the profiles of its ``text`` values.

    Rows with a null language or no letters are ignored. Duplicate rows all contribute.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for chunk in iter_chunk_slices(batch["text"]):
                labels = batch["lang"][chunk].dictionary_encode()
                profiles = sum_ngram_profiles(
                    batch["text"][chunk], labels.indices.to_numpy(), dimensions
                )
                for lang, vector in zip(labels.dictionary.to_pylist(), profiles):
                    sums[lang] = sums.get(lang, 0) + vector
            yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})

    training_df = ensure_parallelism(labelled_df.select("lang", "text").dropna())
    components_df = (
        training_df.mapInArrow(
            compute_partial_sums, "lang string, vector array<double>"
        )
        .select("lang", posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
    )
    vector = sort_array(collect_list(struct("place", "value"))).value
    prototypes_df = components_df.groupBy("lang").agg(vector.alias("vector"))
    prototypes_df = prototypes_df.where(exists("vector", lambda value: value != 0))
    table = prototypes_df.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(table) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it does not name languages"
        )
    prototypes = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return LanguageModel(table["lang"].to_pylist(), _l2_normalize_rows(prototypes))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype (0 if negative).

    Predictions depend only on the full text, so identical texts get identical results. The result
    is ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
    Ties go to the first language in code point order. Empty input returns no rows.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return with_struct_fields(ensure_parallelism(documents), predict("text"))


def letter_hypervector(code_point: int, dimensions: int) -> np.ndarray:
    """Return a letter's hypervector as bits, where 1 encodes -1 so XOR acts as multiplication."""
    digest = hashlib.shake_128(code_point.to_bytes(4, "big")).digest(
        -(-dimensions // 8)
    )
    return np.unpackbits(np.frombuffer(digest, np.uint8), count=dimensions).view(
        np.int8
    )


def sum_ngram_profiles(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum text profiles by zero-based group ID.

    Each n-gram is weighted 1 + floor(log2(count)) per text, so repeated words cannot dominate.
    """
    text_ids, ngrams = _extract_ngrams(texts)
    ngram_ids, unique_ngrams = pd.factorize(ngrams)
    pair_keys, counts = np.unique(ngram_ids * len(texts) + text_ids, return_counts=True)
    ngram_ids, text_ids = np.divmod(pair_keys, len(texts))
    weights = np.frexp(counts)[1]
    num_groups = int(group_ids.max()) + 1

    code_points = unique_ngrams[:, None] >> (CODE_POINT_BITS * np.arange(GRAM)) & (
        2**CODE_POINT_BITS - 1
    )
    alphabet, letter_ids = np.unique(code_points, return_inverse=True)
    vectors = np.array(
        [letter_hypervector(int(cp), dimensions) for cp in alphabet], np.int8
    )
    rotated = [np.roll(vectors, position, axis=-1) for position in range(GRAM)]

    sums = np.zeros((num_groups, dimensions))
    for start in range(0, len(unique_ngrams), NGRAMS_PER_MATMUL):
        block = letter_ids.reshape(-1, GRAM)[start : start + NGRAMS_PER_MATMUL]
        ngram_vectors = rotated[0][block[:, 0]]
        for position in range(1, GRAM):
            ngram_vectors ^= rotated[position][block[:, position]]
        pair_slice = slice(*np.searchsorted(ngram_ids, [start, start + len(block)]))
        flat_indices = (
            group_ids[text_ids[pair_slice]] * len(block) + ngram_ids[pair_slice] - start
        )
        group_weights = np.bincount(
            flat_indices, weights[pair_slice], num_groups * len(block)
        ).reshape(num_groups, -1)
        negative_weights = group_weights.astype(np.float32) @ ngram_vectors.astype(
            np.float32
        )
        sums += group_weights.sum(axis=1, keepdims=True) - 2 * negative_weights
    return sums


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and packed n-grams, collapsing each run of non-letters to one space."""
    padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    char_map = np.full(code_points.max() + 1, _SPACE, np.int64)
    letters = [cp for cp in pd.unique(code_points) if chr(cp).isalpha()]
    char_map[letters] = letters
    code_points = char_map[code_points]
    is_letter = code_points != _SPACE
    keep_mask = np.r_[
        True, is_letter[1:] | is_letter[:-1] | (text_ids[1:] != text_ids[:-1])
    ]
    code_points, text_ids = code_points[keep_mask], text_ids[keep_mask]
    num_ngrams = max(len(code_points) - GRAM + 1, 0)
    ngrams = sum(
        code_points[i : i + num_ngrams] << (CODE_POINT_BITS * i) for i in range(GRAM)
    )
    is_same_text = text_ids[:num_ngrams] == text_ids[GRAM - 1 :]
    return text_ids[:num_ngrams][is_same_text], ngrams[is_same_text]


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
