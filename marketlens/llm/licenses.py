"""Detect license notices with a positional index of the templates' rarest words.

Words are weighted by their inverse document frequency (IDF) in the corpus. Only each template's
highest-weighted words (anchors) are indexed, enough that every match contains at least one. Each anchor
occurrence in a document gives a candidate start position. A candidate matches if all key phrases occur near
their expected positions and the words found near theirs cover enough of the template's weight.

Text is split into words on non-alphanumeric ASCII characters, and ASCII letters are lowercased.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm import corpus
from marketlens.llm.arrays import (
    chunks,
    to_list_array,
    offsets_to_group_ids,
    split_words,
)
from marketlens.llm.license_templates import DEFAULT_TEMPLATES, Template
from marketlens.llm.postings import Postings

MIN_COVERAGE = 0.6
MAX_DRIFT = 2

_MATCH_SCHEMA = (
    "struct<template:int, label:string, start:long, end:long, coverage:double>"
)
_SCAN_SCHEMA = f"doc_id long, n_words long, matches array<{_MATCH_SCHEMA}>"


class _CompiledTemplate(NamedTuple):
    """A template's term ids, normalized term weights and (start, end) key phrase spans."""

    terms: np.ndarray
    shares: np.ndarray
    key_phrases: list[tuple[int, int]]


class LicenseIndex(NamedTuple):
    """Templates compiled for scanning. Each row of `anchors` is (rare term id, template id, position in template)."""

    labels: pa.Array
    vocabulary: pa.Array
    patterns: list[_CompiledTemplate]
    anchors: np.ndarray
    min_coverage: float


def build_license_index(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> LicenseIndex:
    """Index each template by its terms with the lowest document frequency in `docs`."""
    vocabulary = (
        split_words(pa.array([template.wording for template in templates]))
        .strings()
        .unique()
    )
    idf = _inverse_document_frequencies(docs, vocabulary)
    patterns, anchors = [], []
    for template_id, template in enumerate(templates):
        terms, offsets = _encode_terms(pa.array(template.parts()), vocabulary)
        weights = idf[terms] / idf[terms].sum()
        patterns.append(
            _CompiledTemplate(terms, weights, list(zip(offsets[1::2], offsets[2::2])))
        )
        rarest_first = np.argsort(-weights, kind="stable")
        n_anchors = (
            np.searchsorted(
                np.cumsum(weights[rarest_first]), 1 - min_coverage + 1e-9, "right"
            )
            + 1
        )
        anchors += [
            (terms[position], template_id, position)
            for position in rarest_first[:n_anchors]
        ]
    labels = pa.array([template.label for template in templates])
    return LicenseIndex(labels, vocabulary, patterns, np.array(anchors), min_coverage)


def scan_licenses(
    docs: DataFrame, index: LicenseIndex, max_drift: int = MAX_DRIFT
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and all `matches` in its full text, in order, without a shuffle.

    A match has the `template` id and `label`, the word span from the `start` of its first key phrase to the
    exclusive `end` of its last, and the weighted `coverage`. A word may be up to `max_drift` positions from
    its expected position. Null or empty text has no words and no matches. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            terms, offsets = _encode_terms(chunk["text"], index.vocabulary)
            matches = _find_matches(terms, offsets, index, max_drift)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": np.diff(offsets),
                    "matches": matches,
                }
            )

    return corpus.select_texts(docs).drop("text_hash").mapInArrow(scan, _SCAN_SCHEMA)


def _encode_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's term id (-1 if out of vocabulary) and the offsets that group the words by text."""
    words = split_words(texts)
    return (
        pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy(),
        words.bounds,
    )


def _inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for chunk in chunks(batches):
            terms, offsets = _encode_terms(chunk["text"], vocabulary)
            doc_term_pairs = pc.unique(
                (offsets_to_group_ids(offsets) * vocab_size + terms)[terms >= 0]
            ).to_numpy()
            doc_freqs += np.append(
                np.bincount(doc_term_pairs % vocab_size, minlength=vocab_size),
                len(chunk),
            )
        yield pa.record_batch({"term": np.arange(vocab_size + 1), "holders": doc_freqs})

    partial_counts = (
        corpus.select_texts(docs)
        .select("text")
        .mapInArrow(count_doc_freqs, "term long, holders long")
    )
    doc_freqs = np.zeros(vocab_size + 1)
    for term, count in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = count
    return np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1


def _find_matches(
    terms: np.ndarray, offsets: np.ndarray, index: LicenseIndex, max_drift: int
) -> pa.ListArray:
    in_vocab_positions = np.flatnonzero(terms >= 0)
    postings = Postings(
        terms[in_vocab_positions], in_vocab_positions, len(index.vocabulary)
    )
    matched_anchors = index.anchors[postings.sizes[index.anchors[:, 0]] > 0]
    results = [
        (
            np.empty(0, np.int32),
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
        )
    ]
    for template_id in np.unique(matched_anchors[:, 1]):
        term, _, anchor_pos = matched_anchors[matched_anchors[:, 1] == template_id].T
        hits = postings.positions(term)
        text_ids = np.searchsorted(offsets, hits, "right") - 1
        candidates = np.stack(
            [
                hits - np.repeat(anchor_pos, postings.sizes[term]),
                offsets[text_ids],
                offsets[text_ids + 1],
            ]
        )
        start, end, coverage = _verify_candidates(
            index.patterns[template_id], candidates, terms, postings, max_drift
        )
        is_match = coverage >= index.min_coverage
        results.append(
            (
                np.full(is_match.sum(), template_id, np.int32),
                start[is_match],
                end[is_match],
                coverage[is_match],
            )
        )

    template_ids, start, end, coverage = (
        np.concatenate(column) for column in zip(*results)
    )
    # Several anchors can yield the same match. Deduplicate on (start, template), keeping the highest coverage.
    best_first = np.lexsort((end, -coverage))
    unique_idx = best_first[
        np.unique(
            (start * len(index.patterns) + template_ids)[best_first], return_index=True
        )[1]
    ]
    text_start = offsets[np.searchsorted(offsets, start[unique_idx], "right") - 1]
    labels = index.labels.take(template_ids[unique_idx])
    columns = [
        template_ids[unique_idx],
        labels,
        start[unique_idx] - text_start,
        end[unique_idx] - text_start,
        coverage[unique_idx],
    ]
    matches = pa.StructArray.from_arrays(
        columns, ["template", "label", "start", "end", "coverage"]
    )
    return to_list_array(np.searchsorted(start[unique_idx], offsets), matches)


def _verify_candidates(
    pattern: _CompiledTemplate,
    candidates: np.ndarray,
    terms: np.ndarray,
    postings: Postings,
    max_drift: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and coverage of the candidates that contain all key phrases in order.

    Each column of `candidates` is (template start, text start, text end).
    """
    template_start, text_start, text_end = candidates
    phrase_starts = np.full((len(pattern.key_phrases), len(template_start)), -1)
    for phrase_start, (start, stop) in zip(phrase_starts, pattern.key_phrases):
        for shift in sorted(range(-max_drift, max_drift + 1), key=abs):
            pos = template_start + start + shift
            match_idx = np.flatnonzero(
                (phrase_start < 0)
                & (pos >= text_start)
                & (pos + stop - start <= text_end)
            )
            for offset, term in enumerate(pattern.terms[start:stop]):
                match_idx = match_idx[terms[pos[match_idx] + offset] == term]
            phrase_start[match_idx] = pos[match_idx]
    has_all_phrases = (phrase_starts[0] >= 0) & (
        np.diff(phrase_starts, axis=0) > 0
    ).all(axis=0)

    template_start, text_start, text_end = candidates[:, has_all_phrases]
    missing_weight = np.zeros(len(template_start))
    for offset, (term, weight) in enumerate(zip(pattern.terms, pattern.shares)):
        next_pos = postings.first_from(
            term, np.maximum(template_start + offset - max_drift, text_start)
        )
        missing_weight += weight * (
            next_pos > np.minimum(template_start + offset + max_drift, text_end - 1)
        )
    start, stop = pattern.key_phrases[-1]
    return (
        phrase_starts[0, has_all_phrases],
        phrase_starts[-1, has_all_phrases] + stop - start,
        1 - missing_weight,
    )
