"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang) and, for the jobs that need them, `benchmark`
(item_id, text), `labels` (doc_id, toxic) and `pages` (page_id, url).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from marketlens.llm import (
    corpus,
    decontamination,
    language_id,
    licenses,
    line_dedup,
    lm_scoring,
    near_dedup,
    packing,
    quality,
    surrogates,
    url_filter,
)
from marketlens.llm.license_templates import BASE_TEMPLATES
from marketlens.sources.storage import exists, materialize
from marketlens.sources.tables import (
    read_table_as_stored,
    create_small_table,
    table_path,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    (url_filter.ALLOW, "com", "/"),
    (url_filter.BLOCK, "example.com", "/en/"),
    (url_filter.ALLOW, "www.example.com", "/en/"),
    (url_filter.BLOCK, "net", "/es/"),
    (url_filter.BLOCK, "net", "/fr/"),
)
SURROGATE_KEY_SETTING = "spark.marketlens.surrogate.secret"
# For trial runs only. Anyone who knows the key can brute-force the original values, so set your own.
PUBLIC_TRIAL_KEY = "public trial key"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and summarize the matched items."""
    index = materialize(
        decontamination.build_index(read_table_as_stored(spark, data_dir, "documents"))
    )
    matches = decontamination.search_index(
        index, read_table_as_stored(spark, data_dir, "benchmark")
    )
    return decontamination.summarize_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )


def build_content_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> tuple[quality.Rule, ...]:
    """Return the default content rules, plus an abuse rule learned from `labels` if that table exists."""
    if not exists(spark, table_path(data_dir, "labels")):
        return quality.CONTENT_RULES
    abusive_words = quality.learn_abusive_words(
        docs, read_table_as_stored(spark, data_dir, "labels")
    )
    return (*quality.CONTENT_RULES, quality.word_list_rule("abuse", abusive_words))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the length, repetition and content filters."""
    docs = read_table_as_stored(spark, data_dir, "documents")
    cascade = quality.plan_cascade(docs, build_content_rules(spark, docs, data_dir))
    n_words = col("n_words")
    base_failed = (n_words < quality.MIN_WORDS) | quality.is_too_repetitive(
        col("n_repeat_words"), n_words
    )
    passed = ~base_failed & quality.first_rejecting_rule(cascade, col("text")).isNull()
    return (
        quality.compute_quality_metrics(docs)
        .withColumns({"base_failed": base_failed, "kept": passed})
        .drop("text")
    )


def tokenised_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents, split them into pieces and add a CRC32 checksum of each piece's token ids.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    pieces = packing.tokenise_and_split(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack document pieces into as few 2,048-token sequences as possible and return their placements."""
    docs = read_table_as_stored(spark, data_dir, "documents")
    return packing.pack_pieces(tokenised_pieces(docs, tokenizer_dir).drop("ids"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules = create_small_table(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.apply_url_rules(
        read_table_as_stored(spark, data_dir, "pages"), rules
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-tree and unigram models trained on six of seven folds."""
    return lm_scoring.score_documents(
        read_table_as_stored(spark, data_dir, "documents"), corpus.in_fold(7, 2)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_table_as_stored(spark, data_dir, "documents")
    held_out = corpus.in_fold(5, 0)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_id_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.round("score", 6).alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_dedup.cluster_near_duplicates(
        read_table_as_stored(spark, data_dir, "documents")
    ).drop("text_hash")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the secret in the `SURROGATE_KEY_SETTING` session config."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_TRIAL_KEY)
    return surrogates.replace_personal_data(
        read_table_as_stored(spark, data_dir, "documents"), secret_key
    ).select(
        "doc_id",
        "text",
        size("replacements").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("replacements.kind")), ",").alias("kinds"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license phrases and notices; `score` is the highest template coverage, or 0."""
    docs = read_table_as_stored(spark, data_dir, "documents")
    scanned = licenses.scan_licenses(docs, licenses.build_license_index(docs))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(BASE_TEMPLATES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_distinct("matches.label")), ",").alias("labels"),
        F.round(coalesce(array_max("matches.coverage"), lit(0.0)), 6).alias("score"),
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate lines dropped from each document and the SHA-256 of the remaining text."""
    deduped = line_dedup.dedup_lines(
        read_table_as_stored(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )
