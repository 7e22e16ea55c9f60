"""Count and score language model events, such as words or byte n-grams, in texts.

An event is a 64-bit key, and a text's log probability is the sum over its events. A model may be far
too large to broadcast, but a bounded set of frequent events (the head) covers nearly all occurrences.
The head is looked up map-side, and only the remaining occurrences (the tail) need a shuffle join with
the model. The head size affects performance but never the scores.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from marketlens.llm.arrays import chunks, to_list_array, run_start_mask
from marketlens.operators.joins import lookup_join
from marketlens.session import run_concurrently
from marketlens.sources.storage import materialize

MAX_HEAD_EVENTS = 1_000_000

# Returns the event keys for a batch of texts (at least one per text) and the offsets that group them by text.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_KEYS_PER_MERGE = 2**21
_PARTIAL_SCORE_SCHEMA = (
    "struct<n_events:long, n_known:long, log10_p:double, tail:array<long>>"
)


class EventModel(NamedTuple):
    """An event extractor, training `counts` (`key`, `count`), and a function mapping keys to `log10_p` and `known`."""

    events: EventExtractor
    counts: DataFrame
    probabilities: Callable[[DataFrame], DataFrame]


def count_events(texts: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Return a materialized table of the `count` of each `key` across all texts, using map-side pre-aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunks(batches):
            keys = np.sort(extract_events(chunk["text"])[0])
            run_starts = np.flatnonzero(run_start_mask(keys))
            buffer.append((keys[run_starts], np.diff(run_starts, append=len(keys))))
            if sum(len(keys) for keys, _ in buffer) > _KEYS_PER_MERGE:
                yield _merge_counts(buffer)
                buffer = []
        if buffer:
            yield _merge_counts(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return materialize(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def score_events(
    texts: DataFrame,
    models: dict[str, EventModel],
    max_head_events: int = MAX_HEAD_EVENTS,
) -> DataFrame:
    """Replace `text` with one struct per model: `n_events`, `n_known` (seen in training) and the total `log10_p`."""
    spark = texts.sparkSession
    passthrough = texts.drop("text")
    heads = run_concurrently(
        spark,
        [
            lambda model=model: _collect_head_events(model, max_head_events)
            for model in models.values()
        ],
    )
    heads_bc = spark.sparkContext.broadcast(dict(zip(models, heads)))
    extractors = {name: model.events for name, model in models.items()}

    def score_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {
            name: (pd.Index(keys), np.append(values, 0.0))
            for name, (keys, values) in heads_bc.value.items()
        }
        for chunk in chunks(batches):
            scored = chunk.drop_columns("text")
            for name, lookup in lookups.items():
                scored = scored.append_column(
                    name, _score_head_events(*extractors[name](chunk["text"]), *lookup)
                )
            yield scored

    score_fields = StructType.fromDDL(
        ", ".join(f"{name} {_PARTIAL_SCORE_SCHEMA}" for name in models)
    )
    scored = texts.mapInArrow(
        score_heads, StructType([*passthrough.schema.toNullable(), *score_fields])
    )
    partial_scores = materialize(
        scored.withColumn("row", monotonically_increasing_id())
    )
    heads_bc.unpersist()

    tail_scores = run_concurrently(
        spark,
        [
            lambda name=name: _score_tail_events(partial_scores, name, models[name])
            for name in models
        ],
    )
    total_columns = []
    for name, tail in zip(models, tail_scores):
        partial_scores = partial_scores.join(tail, "row", "left")
        sums = [
            expr(f"{name}.{field} + coalesce({name}_tail.{field}, 0) AS {field}")
            for field in ("n_known", "log10_p")
        ]
        total_columns.append(struct(f"{name}.n_events", *sums).alias(name))
    return partial_scores.select(*passthrough.columns, *total_columns)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return pa.record_batch(
        {
            "key": keys[order[run_starts]],
            "count": np.add.reduceat(counts[order], run_starts),
        }
    )


def _collect_head_events(
    model: EventModel, max_events: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect keys and log probabilities of at most `max_events` frequent events, using a power-of-two count threshold."""
    bit_length = length(F.bin("count"))
    histogram = sorted(model.counts.groupBy(bit_length).count().collect(), reverse=True)
    running_totals = accumulate(num_events for _, num_events in histogram)
    head_buckets = [
        bits
        for (bits, _), total in zip(histogram, running_totals)
        if total <= max_events
    ]
    head = (
        model.probabilities(
            model.counts.where(bit_length.isin(head_buckets)).select("key")
        )
        .drop("known")
        .toArrow()
    )
    return head["key"].to_numpy(), head["log10_p"].to_numpy()


def _score_head_events(
    keys: np.ndarray, offsets: np.ndarray, head_index: pd.Index, log10_p: np.ndarray
) -> pa.StructArray:
    idx = head_index.get_indexer(keys)
    tail_positions = np.flatnonzero(idx < 0)
    tail_offsets = np.searchsorted(tail_positions, offsets)
    sums = [
        np.diff(offsets),
        np.diff(offsets - tail_offsets),
        np.add.reduceat(log10_p[idx], offsets[:-1]),
    ]
    columns = [*map(pa.array, sums), to_list_array(tail_offsets, keys[tail_positions])]
    return pa.StructArray.from_arrays(
        columns, ["n_events", "n_known", "log10_p", "tail"]
    )


def _score_tail_events(
    partial_scores: DataFrame, name: str, model: EventModel
) -> DataFrame:
    occurrences = partial_scores.select("row", explode(f"{name}.tail").alias("key"))
    probabilities = materialize(
        model.probabilities(occurrences.select("key").distinct())
    )
    sums = struct(count_if("known").alias("n_known"), F.sum("log10_p").alias("log10_p"))
    joined = lookup_join(
        occurrences, probabilities, "key", how="inner", spread_by="row"
    )
    return joined.groupBy("row").agg(sums.alias(f"{name}_tail"))
