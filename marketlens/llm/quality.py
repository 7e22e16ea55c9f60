"""Filter out low-quality documents with a short-circuit cascade of rules, entirely in SQL expressions.

Each rule's runtime and rejections are measured on a sample. Rules are then ordered greedily by
rejections per second on the rows that pass the earlier rules. The cascade is one CASE expression,
so evaluation stops at the first rule that rejects a document. The order affects only the cost and
which rule is reported, never which documents are kept.
"""

import math
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log,
    octet_length,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from marketlens.llm import corpus
from marketlens.llm import text_measures as measures
from marketlens.llm.expressions import let
from marketlens.operators.sizing import repartition_if_small
from marketlens.sources.storage import materialize

SAMPLE_ROWS = 500
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_TIMER_RESOLUTION = 1e-3
# Prior odds that a word is abusive, and the probability that a text containing an abusive word is toxic.
_ABUSIVE_ODDS = 0.002
_ABUSIVE_TOXIC_SHARE = 0.95
# A fixed-length prefix serves as a language-agnostic approximation of a word's stem.
_STEM_CHARS = 5


@dataclass(frozen=True)
class Rule:
    """A named predicate on a non-null text that is true if the text should be rejected."""

    name: str
    rejects: Callable[[Column], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its runtime on the sample and its rejection rate among the rows that reach it."""

    rule: Rule
    seconds: float
    rejection_rate: float


def char_share_rule(name: str, pattern: str, max_share: float) -> Rule:
    """Build a rule that rejects a text if matches of `pattern` cover more than `max_share` of its characters."""
    return Rule(
        name,
        lambda text: measures.count_matched_chars(text, pattern)
        > max_share * length(text),
    )


def word_list_rule(
    name: str, blocklist: Sequence[str], min_hits: int = 2, min_share: float = 0.005
) -> Rule:
    """Build a rule that rejects a text if at least `min_hits` and `min_share` of its words are in the lowercase `blocklist`."""

    def should_reject(words: Column) -> Column:
        hits = size(F.filter(words, lambda word: word.isin(*blocklist)))
        return hits >= greatest(lit(min_hits), min_share * size(words))

    return Rule(
        name,
        lambda text: (
            let(measures.normalized_words(text), should_reject)
            if blocklist
            else lit(False)
        ),
    )


def learn_abusive_words(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Learn a blocklist for `word_list_rule` from all distinct texts covered by `labels` (`doc_id`, `toxic`).

    A word is included if it is more likely abusive than not. Its low prior odds rise with each toxic use and
    fall with each clean text, relative to the toxicity base rate of the text's `lang`, if that column exists.
    Other abusive words with the same stem raise the prior odds to at most 1:1, so rare inflections of an
    insult are learned together. Allowing for one clean outlier, at least 90% of its texts must be toxic.
    """
    counts = materialize(_word_counts(docs, labels))
    smoothed_toxic_rate = (F.sum("toxic") + 1) / (F.sum("toxic") + F.sum("clean") + 2)
    base_rates = counts.groupBy("lang").agg(
        least(smoothed_toxic_rate, lit(_ABUSIVE_TOXIC_SHARE)).alias("usual")
    )
    toxic_log_ratio = log(_ABUSIVE_TOXIC_SHARE / col("usual"))
    clean_log_ratio = log((1 - _ABUSIVE_TOXIC_SHARE) / (1 - col("usual")))
    by_word = counts.join(broadcast(base_rates), "lang").groupBy("word")
    word_scores = by_word.agg(
        left("word", lit(_STEM_CHARS)).alias("stem"),
        F.sum(col("uses") * toxic_log_ratio + col("clean") * clean_log_ratio).alias(
            "evidence"
        ),
        (F.sum("toxic") >= 9 * (F.sum("clean") - 1)).alias("precise"),
    )
    # Log-likelihood ratio of the word's counts if half the words with its stem are abusive versus none.
    word_scores = word_scores.withColumn(
        "vote", expr("greatest(evidence, 0) + ln((1 + exp(-abs(evidence))) / 2)")
    )
    stem_scores = word_scores.groupBy("stem").agg(F.sum("vote").alias("votes"))
    stem_evidence = greatest(col("votes") - col("vote"), lit(0))
    log_odds = least(math.log(_ABUSIVE_ODDS) + stem_evidence, lit(0)) + col("evidence")
    abusive_words = (
        word_scores.filter("precise AND evidence > 0")
        .join(stem_scores, "stem")
        .filter(log_odds > 0)
    )
    return sorted(row.word for row in abusive_words.select("word").collect())


def _word_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the distinct `toxic` and `clean` texts and the toxic `uses` per `lang` and `word`.

    `uses` counts toxic texts deduplicated by the preceding word, so copies of a text count only once.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna().distinct()
    label_lookup = (
        broadcast(valid_labels)
        if labels.count() <= corpus.MAX_BROADCAST_KEYS
        else valid_labels
    )
    lang = (
        coalesce(docs["lang"].cast("string"), lit(""))
        if "lang" in docs.columns
        else lit("")
    )
    texts = docs.select(
        docs["doc_id"].cast("long"), lang, corpus.text_or_empty(docs)
    ).toDF("doc_id", "lang", "text")
    labelled_texts = texts.join(label_lookup, "doc_id").drop("doc_id").distinct()
    words = measures.normalized_words(col("text"))

    bigrams = let(
        words,
        lambda tokens: transform(
            tokens, lambda word, i: struct(word, xxhash64(get(tokens, i - 1)))
        ),
    )
    toxic_texts = labelled_texts.filter("toxic = 1").withColumn(
        "text_hash", xxhash64("text")
    )
    occurrences = toxic_texts.select(
        "lang", "text_hash", inline(bigrams).alias("word", "before")
    )
    context_per_text = occurrences.groupBy("lang", "word", "text_hash").agg(
        F.min("before").alias("before")
    )
    toxic_counts = context_per_text.groupBy("lang", "word", "before").agg(
        F.count("*").alias("toxic"), lit(1).alias("uses")
    )
    clean_words = labelled_texts.filter("toxic = 0").select(
        "lang", explode(array_distinct(words)).alias("word")
    )
    combined = toxic_counts.unionByName(
        clean_words.withColumn("clean", lit(1)), allowMissingColumns=True
    ).fillna(0)
    return combined.groupBy("lang", "word").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean", "uses"))
    )


def is_too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    """Check whether more than `MAX_REPEATED_PERCENT` percent of a text's words are in repeated phrases."""
    return 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words.cast("long")


def _has_repeated_phrases(text: Column) -> Column:
    return let(
        measures.split_words(text),
        lambda words: is_too_repetitive(
            measures.count_repeated_phrase_words(words), size(words)
        ),
    )


def _has_repeated_lines(text: Column) -> Column:
    return let(
        measures.lines_with_words(text),
        lambda lines: 2 * measures.repeats(lines) > size(lines),
    )


BASE_RULES = (
    Rule(
        "too_few_words",
        lambda text: ~text.rlike(rf"\A\s*+(?:\S++\s++){{{MIN_WORDS - 1}}}\S"),
    ),
    Rule("repeated_phrases", _has_repeated_phrases),
)
CONTENT_RULES = (
    char_share_rule("symbols", measures.SYMBOLS, 0.05),
    char_share_rule("capitals", r"\p{Lu}", 0.4),
    char_share_rule("few_letters", r"[!-@\[-`{-~]", 0.4),
    char_share_rule("stutter", r"\s(\S++)(?=\s++\1(?!\S))", 0.3),
    Rule("repeated_lines", _has_repeated_lines),
)
DEFAULT_RULES = BASE_RULES + CONTENT_RULES


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order the rules by rejections per second on a random sample of at most `sample_rows` documents."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = materialize(
        docs.select(corpus.text_or_empty(docs).alias("text"))
        .sample(fraction, seed=0)
        .limit(sample_rows)
    )
    predicates = [coalesce(rule.rejects(col("text")), lit(False)) for rule in rules]
    # This first run doubles as a warm-up, so compilation time is not counted in the rules' cost.
    outcome_counts = sample.groupBy(array(*predicates)).count().collect()
    scan_seconds = _time_expression(sample, octet_length("text"))
    rule_seconds = [
        max(_time_expression(sample, predicate) - scan_seconds, _TIMER_RESOLUTION)
        for predicate in predicates
    ]
    return order_rules(
        rules,
        rule_seconds,
        {tuple(outcome): count for outcome, count in outcome_counts},
    )


def order_rules(
    rules: Sequence[Rule],
    rule_seconds: Sequence[float],
    outcome_counts: Mapping[tuple, int],
) -> list[CascadeStep]:
    """Order rules greedily, given the number of sampled rows for each combination of rule results.

    Rows rejected by an earlier rule do not count towards later ones. Ties are broken by cost, then by input order.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_counts = {
            i: sum(count for outcome, count in outcome_counts.items() if outcome[i])
            for i in remaining
        }
        best = min(
            remaining,
            key=lambda i: (-rejection_counts[i] / rule_seconds[i], rule_seconds[i]),
        )
        steps.append(
            CascadeStep(
                rules[best],
                rule_seconds[best],
                rejection_counts[best] / max(sum(outcome_counts.values()), 1),
            )
        )
        outcome_counts = {
            outcome: count
            for outcome, count in outcome_counts.items()
            if not outcome[best]
        }
        remaining.remove(best)
    return steps


def first_rejecting_rule(cascade: Sequence[CascadeStep], text: Column) -> Column:
    """Return the name of the first rule that rejects a non-null text, or null if it passes all rules."""
    rule_name = when(lit(False), lit(None).cast("string"))
    for step in cascade:
        rule_name = rule_name.when(step.rule.rejects(text), step.rule.name)
    return rule_name


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Keep the rows that pass every rule, preserving all columns.

    Each row is evaluated on its full text alone, so null ids and duplicate rows need no special handling.
    A null text is treated as empty, which has too few words. Empty input returns no rows.
    """
    cascade = plan_cascade(docs, rules)
    repartitioned = repartition_if_small(docs)
    passes_rules = first_rejecting_rule(
        cascade, corpus.text_or_empty(repartitioned)
    ).isNull()
    # A plain filter would be pushed down below the repartition and run in the few tasks of a small input.
    return repartitioned.select(inline(when(passes_rules, array(struct("*")))))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` for each row.

    All counts are 0 for a null or empty text. Other input columns are ignored.
    """
    text, words = col("text"), col("words")
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": measures.count_matched_chars(text, measures.SYMBOLS),
        "n_dup_lines": let(measures.lines_with_words(text), measures.repeats),
        "n_repeat_words": measures.count_repeated_phrase_words(words),
    }
    with_words = corpus.select_texts(docs).withColumn(
        "words", measures.split_words(text)
    )
    return with_words.select(
        "doc_id",
        "text",
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )


def _time_expression(sample: DataFrame, expression: Column) -> float:
    start_time = time.perf_counter()
    sample.select(expression.alias("value")).write.format("noop").mode("append").save()
    return time.perf_counter() - start_time
