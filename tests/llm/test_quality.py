"""Tests for text quality metrics against a Python reference, and for rule cascade ordering and short-circuiting."""

import os
from collections import Counter

from pyspark.sql.functions import avg, col, expr, isnull, raise_error

from marketlens.llm import corpus, jobs, quality
from marketlens.llm.quality import Rule, CascadeStep
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    tokenize_whitespace,
    write_tables,
    documents,
    generate_words,
    read_sample_rows,
)

WORDS = generate_words("clean", 200)
# Each text is constructed to fail the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(WORDS[:19]),
    "repeated_phrases": " ".join(WORDS + WORDS[:40]),
    "symbols": " | ".join(WORDS),
    "capitals": " ".join(WORDS).upper(),
    "few_letters": " ".join(str(number**3) for number in range(100)),
    "stutter": " ".join(word for word in WORDS for _ in range(3)),
    "repeated_lines": "\n".join(
        [
            " ".join(WORDS),
            "home",
            "back",
            "home",
            "top",
            "back",
            "top",
            "home",
            "top",
            "back",
        ]
    ),
}


def expected_quality_metrics(doc_id, text):
    words = tokenize_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * repeated_count > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        base_failed,
    )


def test_report_matches_reference_metrics(spark, tiny_dir, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *read_sample_rows(spark, tiny_dir),
        *enumerate(LOW_QUALITY_TEXTS.values(), 7000),
        *(
            (7100 + size, " ".join(generate_words(size, size, vocabulary=2)))
            for size in range(60)
        ),
        *((7200 + size, "la " * size) for size in (7, 8, 9)),
        (7300, " ".join(WORDS[:85] + WORDS[:15])),
        (7301, " ".join(WORDS + generate_words("long", 100_000) + WORDS)),
    ]
    report = jobs.quality_report(
        spark, write_tables(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:7] for row in report], [expected_quality_metrics(*row) for row in rows]
    )
    assert not any(
        row.kept for row in report if row.base_failed or row.doc_id in range(7000, 7100)
    )
    assert [row.kept for row in report if row.doc_id in (7300, 7301)] == [True, True]


def test_each_rule_rejects_matching_low_quality_text(spark):
    docs = documents(
        spark,
        [*LOW_QUALITY_TEXTS.items(), (None, " ".join(WORDS[:20]))],
        "name string, text string",
    )
    for rules in (quality.DEFAULT_RULES, quality.DEFAULT_RULES[::-1]):
        rejected_by = quality.first_rejecting_rule(
            [CascadeStep(rule, 1, 0) for rule in rules], col("text")
        )
        assert all(
            name == rule for name, rule in docs.select("name", rejected_by).collect()
        )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, isnull) for name in ("slow", "overlapping", "cheap", "idle")]
    outcome_counts = {
        (False, True, True, False): 30,
        (True, False, False, False): 50,
        (False,) * 4: 20,
    }
    steps = quality.order_rules(rules, [10, 2, 1, 0.5], outcome_counts)
    assert [(step.rule.name, step.rejection_rate) for step in steps] == [
        ("cheap", 0.3),
        ("slow", 50 / 70),
        ("idle", 0),
        ("overlapping", 0),
    ]


def test_plan_cascade_puts_only_effective_rule_first(spark):
    docs = documents(
        spark, [(doc_id, LOW_QUALITY_TEXTS["capitals"]) for doc_id in range(50)]
    )
    cascade = quality.plan_cascade(docs, sample_rows=20)
    assert (cascade[0].rule.name, cascade[0].rejection_rate) == ("capitals", 1)
    assert {step.rule for step in cascade} == set(quality.DEFAULT_RULES)


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule("trap", lambda text: raise_error(text).cast("boolean"))
    rejected_by = quality.first_rejecting_rule(
        [CascadeStep(quality.BASE_RULES[0], 1, 1), CascadeStep(raising_rule, 1, 0)],
        col("text"),
    )
    assert (
        documents(spark, [(1, "short")]).select(rejected_by).first()[0]
        == "too_few_words"
    )


def test_filter_preserves_valid_rows_without_python_udfs(spark, capsys):
    valid_rows = [(None, " ".join(WORDS)), (1, " ".join(WORDS)), (1, " ".join(WORDS))]
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *valid_rows, (1, LOW_QUALITY_TEXTS["symbols"])]
    )
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows([row[:2] for row in filtered_df.collect()], valid_rows)
    filtered_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_filter_decisions_agree_with_labels(spark, small_dir):
    labelled_df = jobs.quality_report(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    rate_rows = (
        labelled_df.filter("NOT base_failed")
        .groupBy("quality", "toxic")
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    pass_rates = {
        (high_quality, toxic): rate for high_quality, toxic, rate in rate_rows
    }
    assert (
        pass_rates[1, 0] > 0.99 and pass_rates[0, 0] < 0.05 and pass_rates[1, 1] < 0.6
    )


def test_abuse_rule_generalises_to_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = corpus.in_fold(4, 0)
    rule = quality.word_list_rule(
        "abuse", quality.learn_abusive_words(docs, labels.filter(~is_held_out))
    )
    held_out_df = docs.join(labels.filter(is_held_out).filter("quality = 1"), "doc_id")
    rejection_rates = dict(
        held_out_df.groupBy("toxic")
        .agg(avg(rule.rejects(corpus.text_or_empty(docs)).cast("int")))
        .collect()
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.005


def test_abuse_rule_covers_every_language_in_small_corpus(spark, small_dir):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rule = quality.word_list_rule("abuse", quality.learn_abusive_words(docs, labels))
    text = corpus.text_or_empty(docs)
    high_quality_df = docs.join(labels.filter("quality = 1"), "doc_id").filter(
        ~quality.BASE_RULES[0].rejects(text)
    )
    rate_rows = (
        high_quality_df.groupBy("lang", "toxic")
        .agg(avg(rule.rejects(text).cast("int")))
        .collect()
    )
    rejection_rates = {(lang, toxic): rate for lang, toxic, rate in rate_rows}
    for lang in ("de", "en", "es", "fr"):
        assert rejection_rates[lang, 1] > 0.9 and rejection_rates[lang, 0] < 0.005, lang


def test_learns_rare_abusive_word_variants_despite_language_imbalance(spark):
    # These insults and both languages are made up for this test.
    variants = [f"grumpkin{suffix}" for suffix in "abcdefgh"]
    minority_rows = [
        (n, " ".join(generate_words(n, 10) + variants[n : n + 1]), "rare")
        for n in range(80)
    ]
    majority_rows = [(n, f"note{n} is fine", "common") for n in range(100, 30_000)]
    docs = documents(
        spark, minority_rows + majority_rows, "doc_id long, text string, lang string"
    )
    assert (
        quality.learn_abusive_words(
            docs, docs.selectExpr("doc_id", f"doc_id < {len(variants)} AS toxic")
        )
        == variants
    )


def test_ordinary_words_are_not_flagged_in_language_with_only_toxic_labels(spark):
    toxic_rows = [(n, f"name{n} ordinary", "rare") for n in range(20)]
    clean_rows = [(n, " ".join(generate_words(n, 30)), None) for n in range(20, 80)]
    docs = documents(
        spark, toxic_rows + clean_rows, "doc_id long, text string, lang string"
    )
    assert (
        quality.learn_abusive_words(
            docs, docs.selectExpr("doc_id", "doc_id < 20 AS toxic")
        )
        == []
    )


def test_word_list_rule_allows_single_match_or_low_match_density(spark):
    # "grumpkin" is an insult made up for this test.
    rows = [
        (hits, " ".join(generate_words(size, size) + ["Grumpkin!"] * hits))
        for size, hits in ((30, 1), (30, 2), (2000, 3))
    ]
    filtered_df = quality.filter_by_quality(
        documents(spark, rows), [quality.word_list_rule("abuse", ["grumpkin"])]
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 3]


def test_abusive_words_exclude_words_shared_by_near_duplicates(spark):
    # "grumpkin" is an insult made up for this test.
    toxic_rows = [
        (n, " ".join([*generate_words(n, 30), "Grumpkin!"])) for n in range(6)
    ]
    near_duplicates = [
        (10 + n, " ".join(WORDS[:30] + generate_words(f"end{n}", 3))) for n in range(6)
    ]
    label_rows = [
        *((doc_id, 1) for doc_id, _ in toxic_rows + near_duplicates),
        (None, 1),
        (9001, 0),
        (20, 0),
    ]
    labels = documents(spark, label_rows, "doc_id long, toxic int")
    long_row = (20, " ".join(generate_words("long", 300_000)))
    assert quality.learn_abusive_words(
        documents(spark, [*toxic_rows, *near_duplicates, long_row, *EDGE_CASE_ROWS]),
        labels,
    ) == ["grumpkin"]


def test_report_is_empty_for_empty_input(spark, tmp_path):
    tables = {
        "documents": documents(spark, []),
        "labels": documents(spark, [], "doc_id long, toxic int"),
    }
    assert jobs.quality_report(spark, write_tables(tmp_path, **tables)).collect() == []
