"""Score documents by log-likelihood under a context-tree language model and a unigram baseline."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, log10

from marketlens.llm import corpus
from marketlens.llm.arrays import WHITESPACE_SPLIT_TABLE, split_words
from marketlens.llm.context_tree import DEPTH, fit_context_tree
from marketlens.llm.event_scores import (
    MAX_HEAD_EVENTS,
    EventModel,
    count_events,
    score_events,
)
from marketlens.session import run_concurrently

_END_OF_TEXT = 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = DEPTH,
    max_head_events: int = MAX_HEAD_EVENTS,
) -> DataFrame:
    """Train on the rows not matching `held_out`, a predicate on `doc_id`, and score every row.

    `score` is the log10 probability of the full text and its end-of-text marker under context-tree weighting,
    and `bits_per_byte` is the code length, counting the marker as a byte. `base_score` is the log10 probability
    under `fit_unigrams`, over `n_tokens` tokens of which `n_known` occur among the `train_tokens`.

    Null or empty text is scored as just the end-of-text marker. Null ids are preserved, duplicate rows are
    trained on and scored once per occurrence, and other columns are ignored. With no training rows, each byte
    costs eight bits and the baseline is 0. Empty input returns no rows.
    """
    rows = corpus.select_texts(docs).select(
        "doc_id", coalesce(held_out, lit(True)).alias("held_out"), "text"
    )
    train_docs = rows.filter(~col("held_out"))
    fit_tasks = [
        lambda: fit_unigrams(train_docs),
        lambda: fit_context_tree(train_docs, depth),
    ]
    (unigram_model, train_tokens), context_tree_model = run_concurrently(
        docs.sparkSession, fit_tasks
    )
    return score_events(
        rows, {"words": unigram_model, "bytes": context_tree_model}, max_head_events
    ).select(
        "doc_id",
        "held_out",
        col("words.n_events").alias("n_tokens"),
        "words.n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("words.log10_p").alias("base_score"),
        col("bytes.log10_p").alias("score"),
        expr("-bytes.log10_p / log10(2) / bytes.n_events").alias("bits_per_byte"),
    )


def fit_unigrams(texts: DataFrame) -> tuple[EventModel, int]:
    """Fit a word unigram model and return it with the training token count.

    Uses add-one smoothing, with a single bucket for all out-of-vocabulary words.
    """
    counts = count_events(texts, word_tokens)
    n_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    def compute_log_probs(keys: DataFrame) -> DataFrame:
        smoothed_prob = (coalesce("count", lit(0)) + 1) / (n_tokens + vocab_size + 1)
        return keys.join(counts, "key", "left").select(
            "key",
            log10(smoothed_prob).alias("log10_p"),
            col("count").isNotNull().alias("known"),
        )

    return EventModel(word_tokens, counts, compute_log_probs), n_tokens


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts into 64-bit word hashes and return them with per-text offsets.

    Each text is split on whitespace, ASCII-lowercased and terminated with an end-of-text token.
    """
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_OF_TEXT)
    return tokens, words.bounds + np.arange(len(words.bounds))
