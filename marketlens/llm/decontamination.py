"""Find benchmark passages in training documents with a positional inverted index.

The index is a table of posting lists, split into segments of a few megabytes of text. Each list is limited
to its segment, so even a word that makes up a third of the corpus causes no skew. A search filters the
index to the benchmark's words and groups the lists by segment. Within a segment, each benchmark window
starts from its rarest word and intersects the other words' lists, shifted by their offsets in the window.

Text is tokenized by splitting on non-alphanumeric ASCII characters and lowercasing A-Z.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketlens.llm import corpus
from marketlens.llm.arrays import (
    sizes_to_offsets,
    chunks,
    to_list_array,
    offsets_to_group_ids,
    concat_ranges,
    chunk_by_weight,
    split_words,
)
from marketlens.llm.postings import SENTINEL_POSITION, Postings
from marketlens.sources.storage import materialize

WINDOW_WORDS = 10
SLOP = 2
SEGMENT_BYTES = 8 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20

# A segment has one row per term, plus one row with an empty term that lists its documents in order.
_INDEX_SCHEMA = "segment long, term binary, gaps array<int>, documents array<struct<doc_id:long,text_hash:long,n_words:long>>"
_MATCHES_SCHEMA = (
    "doc_id long, text_hash long, item_id string, start long, end long, exact boolean"
)
_DOCUMENT_LIST_TERM = b""
_NO_WORD_ID = -1
_CANDIDATE_BATCH_SIZE = 2**19


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build an inverted index of delta-encoded word positions. Persist it to reuse it across benchmarks."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, chunk in enumerate(
            chunks(batches, segment_bytes), first_segment_id
        ):
            yield _build_index_segment(segment_id, chunk)

    return corpus.select_texts(docs).mapInArrow(index_partition, _INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = SLOP,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find the passages in indexed documents that match an item of `benchmark` (`item_id`, `text`).

    A window is `window_size` consecutive words of an item, or the whole item if it is shorter. An exact
    match has those words contiguously, and a proximity match has them in order with 1 to `slop` other words
    in between. Overlapping matches of the same item and match type are merged into a passage from word
    `start` (inclusive) to word `end` (exclusive). The benchmark is broadcast in blocks of about `block_bytes`.
    """
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(col("text") != "")
        .distinct()
    )
    num_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_matches = (
        _search_block(
            index, items.filter(block_id == block).toArrow(), window_size, slop
        )
        for block in range(num_blocks)
    )
    return reduce(DataFrame.unionByName, block_matches)


def summarize_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Report `n_words`, `n_hit` (words in exact matches), the exactly matched `items` and `near_items` per indexed row.

    `near_items` have only proximity matches. Null or empty texts have no words or matches, and long texts
    are indexed in full. Null ids are preserved and duplicate rows each get a result. Items with a null id
    count towards `n_hit` but are not listed. Other input columns are ignored.
    """
    exact_span = when(col("exact"), struct("start", "end"))
    matches_by_doc = matches.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_set(exact_span)).alias("spans"),
        sort_array(collect_set(when(col("exact"), col("item_id")))).alias("items"),
        sort_array(collect_set("item_id")).alias("all_items"),
    )
    covered_words = expr(
        """aggregate(spans, named_struct('words', 0L, 'reach', 0L), (so_far, span) -> named_struct(
               'words', so_far.words + greatest(span.end - greatest(span.start, so_far.reach), 0),
               'reach', greatest(so_far.reach, span.end))).words"""
    )
    docs = index.select(inline("documents")).alias("rows")
    join_condition = expr(
        "rows.doc_id <=> found.doc_id AND rows.text_hash = found.text_hash"
    )
    return docs.join(matches_by_doc.alias("found"), join_condition, "left").select(
        "rows.doc_id",
        "n_words",
        coalesce(covered_words, lit(0)).alias("n_hit"),
        coalesce("items", array()).alias("items"),
        coalesce(array_except("all_items", "items"), array()).alias("near_items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows that contain a benchmark window, preserving all columns.

    Each row is evaluated on its own text, regardless of its id. Rows with null or empty text are kept,
    and an empty benchmark drops nothing.
    """
    matches = search_index(materialize(build_index(docs)), benchmark, window_size, slop)
    return corpus.join_on_document_keys(
        docs, materialize(matches.select("doc_id", "text_hash").distinct()), "left_anti"
    )


def _build_index_segment(segment_id: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    encoded = words.strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    term_count = len(encoded.dictionary)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    offsets = sizes_to_offsets(np.bincount(term_ids, minlength=term_count + 1))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:term_count]] = positions[offsets[:term_count]]
    documents = pa.StructArray.from_arrays(
        [chunk["doc_id"], chunk["text_hash"], pa.array(np.diff(words.bounds))],
        ["doc_id", "text_hash", "n_words"],
    )
    return pa.record_batch(
        {
            "segment": np.full(term_count + 1, segment_id),
            "term": pa.concat_arrays(
                [encoded.dictionary, pa.array([_DOCUMENT_LIST_TERM])]
            ),
            "gaps": to_list_array(offsets, gaps),
            "documents": to_list_array(
                np.append(np.zeros(term_count + 1, int), len(chunk)), documents
            ),
        }
    )


def _search_block(
    index: DataFrame, items: pa.Table, window_size: int, slop: int
) -> DataFrame:
    spark = index.sparkSession
    item_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    vocabulary, windows, window_items = _build_windows(
        items["text"].combine_chunks(), item_ids.indices.to_numpy(), window_size
    )
    benchmark_bc = spark.sparkContext.broadcast(
        (windows, window_items, item_ids.dictionary)
    )
    term_count = len(vocabulary)

    def search_segment(segment: pa.Table) -> pa.Table:
        return _search_segment(segment, term_count, *benchmark_bc.value, slop)

    terms = pa.concat_arrays([vocabulary, pa.array([_DOCUMENT_LIST_TERM])])
    term_lookup = spark.createDataFrame(
        pa.table({"term": terms, "code": np.arange(len(terms))})
    )
    filtered_index = index.join(broadcast(term_lookup), "term").drop("term")
    matches = materialize(
        filtered_index.groupBy("segment").applyInArrow(search_segment, _MATCHES_SCHEMA)
    )
    benchmark_bc.unpersist()
    return matches


def _build_windows(
    texts: pa.Array, items: np.ndarray, window_size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each item's distinct windows as rows of term ids, and the item index of each row."""
    words = split_words(texts)
    encoded = words.strings().dictionary_encode()
    term_ids = np.append(encoded.indices.to_numpy(), np.int32(_NO_WORD_ID))
    word_counts = np.diff(words.bounds)
    window_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window_size + 1, 1), 0
    )
    positions = concat_ranges(words.bounds[:-1], window_counts)[:, None] + np.arange(
        window_size
    )
    positions[positions >= np.repeat(words.bounds[1:], window_counts)[:, None]] = -1
    unique_windows = np.unique(
        np.column_stack([np.repeat(items, window_counts), term_ids[positions]]), axis=0
    )
    return encoded.dictionary, unique_windows[:, 1:], unique_windows[:, 0]


def _search_segment(
    segment: pa.Table,
    term_count: int,
    windows: np.ndarray,
    window_items: np.ndarray,
    item_ids: pa.Array,
    slop: int,
) -> pa.Table:
    sizes = pc.list_value_length(segment["gaps"]).to_numpy()
    cumulative_gaps = sizes_to_offsets(pc.list_flatten(segment["gaps"]).to_numpy())
    positions = cumulative_gaps[1:] - np.repeat(
        cumulative_gaps[sizes_to_offsets(sizes)[:-1]], sizes
    )
    postings = Postings(
        np.repeat(segment["code"].to_numpy(), sizes), positions, term_count
    )
    documents = pc.list_flatten(segment["documents"]).combine_chunks()
    doc_offsets = sizes_to_offsets(documents.field("n_words").to_numpy())
    position_to_doc = offsets_to_group_ids(doc_offsets)

    passages = np.empty((3, 0), np.int64)
    for window_idx, first, last in _find_occurrences(postings, windows, slop):
        doc_idx = position_to_doc[first]
        is_exact = last - first + 1 == (windows[window_idx] != _NO_WORD_ID).sum(axis=1)
        # Leave a one-position gap between documents so that their passages are not merged.
        spans = np.stack(
            [
                2 * window_items[window_idx] + is_exact,
                first + doc_idx,
                last + doc_idx + 1,
            ]
        )
        passages = _merge_spans(
            np.hstack([passages, spans[:, doc_idx == position_to_doc[last]]])
        )
    match_key, start, end = passages
    doc_starts = doc_offsets + np.arange(len(doc_offsets))
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    return pa.table(
        {
            "doc_id": documents.field("doc_id").take(doc_idx),
            "text_hash": documents.field("text_hash").take(doc_idx),
            "item_id": item_ids.take(match_key >> 1),
            "start": start - doc_starts[doc_idx],
            "end": end - doc_starts[doc_idx],
            "exact": match_key & 1 == 1,
        }
    )


def _find_occurrences(
    postings: Postings, windows: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the window index and the first and last positions of all minimal matches, in bounded batches."""
    term_freqs = np.append(postings.sizes, SENTINEL_POSITION).astype(np.int32)[windows]
    candidate_counts = term_freqs.min(axis=1)
    candidate_windows = np.flatnonzero(candidate_counts)
    for batch_slice in chunk_by_weight(
        candidate_counts[candidate_windows], _CANDIDATE_BATCH_SIZE
    ):
        batch_windows = candidate_windows[batch_slice]
        offsets = np.argsort(term_freqs[batch_windows], axis=1, kind="stable")
        terms = np.take_along_axis(windows[batch_windows], offsets, axis=1)
        row_idx = np.repeat(
            np.arange(len(batch_windows)), candidate_counts[batch_windows]
        )
        starts = postings.positions(terms[:, 0]) - offsets[row_idx, 0]
        for rank in range(1, windows.shape[1]):
            term = terms[row_idx, rank]
            expected = starts + offsets[row_idx, rank]
            is_candidate = (term == _NO_WORD_ID) | (
                postings.first_from(term, expected - slop) <= expected + slop
            )
            row_idx = row_idx[is_candidate]
            starts = starts[is_candidate]
        window_idx = np.repeat(batch_windows[row_idx], slop + 1)
        first, last = _find_shortest_span(
            postings,
            windows[window_idx],
            (starts[:, None] - np.arange(slop + 1)).ravel(),
        )
        within_slop = (last < SENTINEL_POSITION) & (
            last - first < (windows[window_idx] != _NO_WORD_ID).sum(axis=1) + slop
        )
        yield window_idx[within_slop], first[within_slop], last[within_slop]


def _find_shortest_span(
    postings: Postings, windows: np.ndarray, min_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match each window's words in order from `min_start`, then scan backwards to find the latest possible start."""
    last = min_start - 1
    for term in windows.T:
        last = np.where(term == _NO_WORD_ID, last, postings.first_from(term, last + 1))
    first = last + 1
    for term in windows.T[::-1]:
        first = np.where(
            term == _NO_WORD_ID, first, postings.last_until(term, first - 1)
        )
    return first, last


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (match_key, start, end) spans that have the same key."""
    match_key, start, end = spans[:, np.lexsort((spans[1], spans[0]))]
    running_max_end = np.maximum.accumulate((match_key << 32) + end)
    group_starts = np.flatnonzero(
        (match_key << 32) + start > np.concatenate([[-1], running_max_end])[:-1]
    )
    return np.stack(
        [
            match_key[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )
