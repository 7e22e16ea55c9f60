"""Identify languages with a string kernel and kernel ridge regression.

Each text is represented as its set of byte n-grams of lengths 1 to 4. The kernel of two texts is the size
of their intersection, normalized to 1 for equal sets. The Nyström method restricts each language's
one-vs-rest regression to a combination of a few hundred landmark texts. The normal equations are summed
across tasks, and scoring is one matrix product per batch of documents, without a shuffle.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    shiftrightunsigned,
    when,
    xxhash64,
)

from marketlens.functions.hashing import mix
from marketlens.llm import corpus
from marketlens.llm.arrays import (
    SPACE,
    sizes_to_offsets,
    chunks,
    encode_padded_texts,
    to_list_array,
    offsets_to_group_ids,
    run_start_mask,
    sliding_window_ints,
)
from marketlens.operators.ordering import top_n_per_group
from marketlens.sources.storage import materialize
from marketlens.sources.tables import create_small_table

UNDETERMINED = "und"
SAMPLE_ROWS = 12_000
NUM_LANDMARKS = 256
MAX_LANDMARK_NGRAMS = 4096
RIDGE_PENALTY = 0.01

_MAX_NGRAM_LENGTH = 4
_PADDING = b"\xff" * (_MAX_NGRAM_LENGTH - 1)
# Map digits and punctuation to spaces, as they carry little language signal. Padding bytes map to zero.
_LETTERS_ONLY = (
    bytes(byte if byte >= 0x80 or chr(byte).isalpha() else SPACE for byte in range(255))
    + b"\0"
)
# Limit batches to 128 rows to bound the size of the dense presence matrix.
_BATCH_OPTIONS = {"size": 2**18, "row_bytes": 2**11}
_HAS_LETTER = r"\p{L}"


class LanguageIdModel(NamedTuple):
    """Landmark n-grams and their per-language weights (landmark presence times regression coefficients)."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def fit_language_id_model(
    train_docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    n_landmarks: int = NUM_LANDMARKS,
    ridge: float = RIDGE_PENALTY,
) -> LanguageIdModel:
    """Fit a model on the `text` and `lang` of at most `sample_rows` rows, stratified equally by language.

    Duplicates and rows with no language or no letters are skipped. Landmarks are split equally among the
    languages, and each keeps at most `MAX_LANDMARK_NGRAMS` n-grams to bound the model size.
    If there are more languages than landmarks, only the most frequent ones are learned.
    """
    spark = train_docs.sparkSession
    rows = train_docs.select(
        train_docs["lang"].cast("string").alias("lang"),
        corpus.text_or_empty(train_docs).alias("text"),
    )
    lang_counts = rows.where(col("lang").isNotNull()).groupBy("lang").count()
    top_langs = lang_counts.orderBy(desc("count"), "lang").take(
        min(n_landmarks, sample_rows)
    )
    languages = [row.lang for row in top_langs]
    rows_per_lang = sample_rows // max(len(top_langs), 1)

    # Hash-sample about twice the target row count, so only those rows are sorted to apply the exact limit.
    fractions = [
        (lang, label, 2 * rows_per_lang / count)
        for label, (lang, count) in enumerate(top_langs)
    ]
    candidates = (
        rows.join(
            broadcast(
                create_small_table(
                    spark, fractions, "lang string, label int, share double"
                )
            ),
            "lang",
        )
        .withColumn("draw", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53)
        .where((col("draw") < col("share")) & col("text").rlike(_HAS_LETTER))
        .distinct()
    )
    ranked = top_n_per_group(
        candidates, ["label"], ["draw"], rows_per_lang, "rank"
    ).select("label", "rank", "text")
    sample = materialize(
        ranked.repartition(spark.sparkContext.defaultParallelism, "label", "rank")
    )

    ngrams, presence = _build_landmarks(
        sample.where(col("rank") <= n_landmarks // max(len(languages), 1))
    )
    if len(ngrams) == 0:
        return LanguageIdModel([UNDETERMINED], ngrams, np.zeros((0, 1)))
    products = _normal_equations(sample, ngrams, presence, len(languages))
    blocks = np.array_split(presence, math.ceil(len(ngrams) / MAX_LANDMARK_NGRAMS))
    scale = 1 / np.sqrt(presence.sum(axis=0))
    count = presence.shape[1]
    landmark_kernel = sum((block * scale).T @ (block * scale) for block in blocks)
    coefficients = np.linalg.lstsq(
        products[:, :count] + ridge * landmark_kernel, products[:, count:], rcond=1e-10
    )[0]
    return LanguageIdModel(
        languages,
        ngrams,
        np.vstack([(block * scale) @ coefficients for block in blocks]),
    )


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Return each row's `doc_id`, the `lang_pred` for its full text, and the regression `score` clipped to [0, 1].

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model is empty.
    Ties go to the more frequent language. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, ngrams, weights = model_broadcast.value
        labels = pa.array(languages)
        vocabulary = pd.Index(ngrams)
        for chunk in chunks(batches, **_BATCH_OPTIONS):
            features, ngram_ids, set_sizes = _build_presence_matrix(
                chunk["text"], vocabulary, np.float64
            )
            scores = features @ weights[ngram_ids] / np.sqrt(set_sizes)[:, None]
            predictions = chunk.drop_columns("text").append_column(
                "lang_pred", labels.take(scores.argmax(axis=1))
            )
            yield predictions.append_column(
                "score", pa.array(scores.max(axis=1).clip(0, 1))
            )

    rows = corpus.select_texts(docs).select(
        "doc_id", col("text").rlike(_HAS_LETTER).alias("readable"), "text"
    )
    return rows.mapInArrow(
        predict, "doc_id long, readable boolean, lang_pred string, score double"
    ).select(
        "doc_id",
        when(col("readable"), col("lang_pred"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(col("readable"), col("score")).otherwise(0.0).alias("score"),
    )


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram) pairs as two arrays, with n-gram bytes left-aligned in 32 bits."""
    data, offsets = encode_padded_texts(
        pc.utf8_lower(texts), b" ", b" " + _PADDING, _LETTERS_ONLY
    )
    keys = np.sort(
        (offsets_to_group_ids(offsets) << 32 | sliding_window_ints(data, ">u4"))[
            data != 0
        ]
    )
    keys_by_length = []
    # Zeroing the last byte preserves the sort order, so one sort covers all n-gram lengths.
    for unused_bits in range(0, 8 * _MAX_NGRAM_LENGTH, 8):
        keys = keys >> unused_bits << unused_bits
        keys = keys[run_start_mask(keys)]
        keys_by_length.append(keys[keys & 0xFF << unused_bits != 0])
    keys = np.concatenate(keys_by_length)
    return keys >> 32, keys & 0xFFFFFFFF


def _build_presence_matrix(
    texts: pa.Array, vocabulary: pd.Index, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a binary text-by-n-gram matrix, its columns' vocabulary ids, and each text's distinct n-gram count.

    Only vocabulary n-grams that occur in at least one text get a column.
    """
    text_ids, ngrams = extract_ngrams(texts)
    ngram_ids = vocabulary.get_indexer(ngrams)
    # Out-of-vocabulary n-grams (id -1) map to an extra last column, which is dropped from the result.
    is_used = np.zeros(len(vocabulary) + 1, bool)
    is_used[ngram_ids] = is_used[-1] = True
    presence = np.zeros((len(texts), is_used.sum()), dtype)
    presence[text_ids, (np.cumsum(is_used) - 1)[ngram_ids]] = 1
    return presence[:, :-1], np.flatnonzero(is_used)[:-1], np.bincount(text_ids)


def _build_landmarks(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks' n-gram vocabulary and a presence matrix of n-grams (rows) by landmarks (columns)."""

    def extract_ngram_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ngrams = extract_ngrams(batch["text"][row : row + 1])[1]
                sampled = ngrams[
                    np.argsort(mix(ngrams.view(np.uint64)))[:MAX_LANDMARK_NGRAMS]
                ]
                yield pa.record_batch(
                    {"grams": to_list_array(np.array([0, len(sampled)]), sampled)}
                )

    ngram_sets = (
        texts.select("text")
        .mapInArrow(extract_ngram_sets, "grams array<long>")
        .toArrow()["grams"]
        .combine_chunks()
    )
    ngrams, ngram_ids = np.unique(ngram_sets.flatten().to_numpy(), return_inverse=True)
    presence = np.zeros((len(ngrams), len(ngram_sets)), bool)
    presence[
        ngram_ids,
        offsets_to_group_ids(sizes_to_offsets(ngram_sets.value_lengths().to_numpy())),
    ] = True
    return ngrams, presence


def _normal_equations(
    sample: DataFrame, ngrams: np.ndarray, presence: np.ndarray, n_languages: int
) -> np.ndarray:
    """Compute K'[K Y], where K is the sample-by-landmark kernel matrix and Y holds the one-hot targets."""
    landmark_sizes = presence.sum(axis=0)
    n_landmarks = presence.shape[1]
    landmarks_broadcast = sample.sparkSession.sparkContext.broadcast(
        (ngrams, np.packbits(presence, axis=1))
    )

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(landmarks_broadcast.value[0])
        packed = landmarks_broadcast.value[1]
        total = np.zeros((n_landmarks, n_landmarks + n_languages))
        for chunk in chunks(batches, **_BATCH_OPTIONS):
            features, ngram_ids, set_sizes = _build_presence_matrix(
                chunk["text"], vocabulary, np.float32
            )
            overlap = np.zeros((len(chunk), n_landmarks))
            for start in range(0, len(ngram_ids), MAX_LANDMARK_NGRAMS):
                block = slice(start, start + MAX_LANDMARK_NGRAMS)
                overlap += features[:, block] @ np.unpackbits(
                    packed[ngram_ids[block]], 1, n_landmarks
                ).astype(np.float32)
            kernel = overlap / np.sqrt(np.outer(set_sizes, landmark_sizes))
            total += kernel.T @ np.hstack(
                [kernel, np.eye(n_languages)[chunk["label"].to_numpy()]]
            )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (
        sample.mapInArrow(sum_products, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("sum"))
    )
    return cells.toArrow().sort_by("cell")["sum"].to_numpy().reshape(n_landmarks, -1)
