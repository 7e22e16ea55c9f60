"""Per-text counts used by the quality rules, implemented as shuffle-free SQL expressions.

Words are delimited by whitespace (space and U+0009 to U+000D). Texts must not be null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    concat_ws,
    get,
    least,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketlens.llm.expressions import let

SYMBOLS = r"[#*$%&|<>]"
PHRASE_WORDS = 8


def split_words(text: Column) -> Column:
    """Split the text on whitespace into an ordered array of words."""
    # Splitting on a single literal character is much faster than splitting on a regex.
    return array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")


def normalized_words(text: Column) -> Column:
    """Lowercase the text and split it on whitespace and ASCII punctuation."""
    return array_remove(
        split(regexp_replace(lower(text), r"[\t-\r!-/:-@]", " "), " "), ""
    )


def count_matched_chars(text: Column, pattern: str) -> Column:
    """Count the code points matched by the pattern."""
    return F.length(text) - F.length(regexp_replace(text, pattern, ""))


def lines_with_words(text: Column) -> Column:
    """Return the non-blank lines."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def repeats(values: Column) -> Column:
    """Count the duplicate elements in an array, excluding first occurrences."""
    return size(values) - size(array_distinct(values))


def count_repeated_phrase_words(
    words: Column, window_size: int = PHRASE_WORDS
) -> Column:
    """Count the words covered by duplicate n-grams of `window_size` words.

    Most texts have no duplicate n-gram hashes. N-grams are compared as strings only for the texts that do.
    """
    hashes = _sliding_windows(
        words, window_size, lambda left, right: xxhash64(left, right)
    )
    phrases = _sliding_windows(
        words, window_size, lambda left, right: concat_ws(" ", left, right)
    )
    indexed_phrases = transform(
        phrases,
        lambda phrase, start: struct(phrase.alias("phrase"), start.alias("start")),
    )
    covered_count = let(
        let(sort_array(indexed_phrases), _duplicate_window_starts),
        lambda starts: _count_covered_words(starts, window_size),
    )
    return (
        when(size(words) <= window_size, 0)
        .when(let(hashes, repeats) == 0, 0)
        .otherwise(covered_count)
        .cast("long")
    )


def _sliding_windows(
    values: Column, window_size: int, merge_fn: Callable[[Column, Column], Column]
) -> Column:
    """Compute one value per window of `window_size` elements by recursively merging its two halves."""
    if window_size == 1:
        return values
    shift = window_size // 2

    def merge_halves(halves: Column) -> Column:
        num_windows = size(halves) - shift
        return zip_with(
            F.slice(halves, 1, num_windows),
            F.slice(halves, shift + 1, num_windows),
            merge_fn,
        )

    return let(_sliding_windows(values, window_size - shift, merge_fn), merge_halves)


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return (get(ordered, index - 1).phrase == window.phrase) | (
            get(ordered, index + 1).phrase == window.phrase
        )

    return sort_array(F.filter(ordered, is_duplicate).start)


def _count_covered_words(starts: Column, window_size: int) -> Column:
    disjoint_lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(window_size)),
    )
    return aggregate(disjoint_lengths, lit(0), lambda acc, length: acc + length)
