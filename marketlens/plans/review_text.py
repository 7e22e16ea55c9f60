"""Text mining jobs for review comments. For stricter cleaning, pass `words.get_extended_stop_words()` as `stop_words`."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.measures import IS_NEGATIVE
from marketlens.plans.inputs import load_master, resolve_output_folder
from marketlens.session import run_concurrently
from marketlens.sources.storage import materialize, publish, publish_all
from marketlens.sources.tables import read_table, create_small_table
from marketlens.text import tfidf, words
from marketlens.text.classifier import TextClassifier, held_out_quality, held_out_report
from marketlens.text.topics import ComplaintTopics
from marketlens.text.words import STOP_WORDS

log = logging.getLogger(__name__)

_SUMMARY_COLUMNS = (
    "master_rows bigint, commented_rows bigint, text_reviews bigint, text_pct double, negative_reviews bigint,"
    " topics int, top_negative_term string, top_positive_term string, roc_auc double"
)


def review_text_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Clean the comments once, run the full text analysis, publish its tables and return a summary row."""
    documents = _materialize_documents(spark, data_dir, stop_words)
    classifier, topics, counts_by_score, master_row_count = run_concurrently(
        spark,
        [
            lambda: TextClassifier.fit(documents),
            lambda: ComplaintTopics.fit(documents),
            lambda: words.count_documents_per_score(documents),
            lambda: load_master(spark, data_dir).count(),
        ],
    )
    predictions = materialize(classifier.predictions())
    published = publish_all(
        spark,
        resolve_output_folder(spark, out_dir, "review_text_report"),
        text_classifier_quality=lambda: held_out_quality(predictions),
        distinguishing_terms=lambda: tfidf.distinguishing_terms(
            documents, counts_by_score
        ),
        review_text_coverage=lambda: review_text_coverage(spark, data_dir),
        top_words_by_score=lambda: words.top_words(documents),
        complaint_topic_overview=lambda: topics.overview(topics.assignments()),
        text_classifier_report=lambda: held_out_report(predictions),
        review_predictive_terms=classifier.predictive_terms,
    )

    top_terms = {
        row.side: row.term
        for row in published["review_predictive_terms"]
        .filter("term_rank = 1")
        .collect()
    }
    metrics = published["text_classifier_quality"].first()
    document_count = sum(counts_by_score.values())
    summary = (
        master_row_count,
        sum(row.commented for row in published["review_text_coverage"].collect()),
        document_count,
        100 * document_count / master_row_count if master_row_count else None,
        topics.size,
        len(topics.components) if topics.vocabulary.terms else 0,
        top_terms.get("negative", "N/A"),
        top_terms.get("positive", "N/A"),
        metrics.roc_auc if metrics else None,
    )
    return create_small_table(spark, [summary], _SUMMARY_COLUMNS)


def review_text_clean(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Lowercase and tokenize review comments, removing stop words and near-empty comments."""
    return words.clean_documents(*_read_reviews_and_orders(spark, data_dir), stop_words)


def review_text_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that have a comment, by review score."""
    return words.compute_comment_coverage(*_read_reviews_and_orders(spark, data_dir))


def top_words_by_score(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the 100 most frequent words in one-star reviews and in five-star reviews."""
    return words.top_words(review_text_clean(spark, data_dir, stop_words))


def review_tfidf_weights(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Compute each review's L2-normalized TF-IDF weights for unigrams and bigrams."""
    documents = _materialize_documents(spark, data_dir, stop_words)
    weights = tfidf.fit_phrase_vocabulary(documents, documents.count()).term_weights(
        documents
    )
    return weights.select("review_id", "order_id", "term", "term_count", "weight")


def distinguishing_terms(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the terms that best distinguish one-star from five-star reviews."""
    documents = _materialize_documents(spark, data_dir, stop_words)
    return tfidf.distinguishing_terms(
        documents, words.count_documents_per_score(documents)
    )


def complaint_topics(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Fit five complaint topics on the negative reviews and return their term weights."""
    return ComplaintTopics.fit(
        _materialize_complaints(spark, data_dir, stop_words)
    ).term_table()


def complaint_topic_overview(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return each complaint topic's top ten terms and the number of reviews where it is the dominant topic."""
    topics = ComplaintTopics.fit(_materialize_complaints(spark, data_dir, stop_words))
    return topics.overview(topics.assignments())


def complaint_topic_assignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each negative review's topic distribution, and publish the top terms and review count per topic."""
    topics = ComplaintTopics.fit(_materialize_complaints(spark, data_dir, stop_words))
    assignments = materialize(topics.assignments())
    output_dir = resolve_output_folder(spark, out_dir, "complaint_topic_assignment")
    publish(topics.overview(assignments), f"{output_dir}/complaint_topic_overview")
    return assignments


def review_text_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Predict whether a review is negative from its text, and publish the test set metrics."""
    predictions = materialize(
        TextClassifier.fit(review_text_clean(spark, data_dir, stop_words)).predictions()
    )
    published = publish_all(
        spark,
        resolve_output_folder(spark, out_dir, "review_text_classifier"),
        text_classifier_quality=lambda: held_out_quality(predictions),
        text_classifier_report=lambda: held_out_report(predictions),
    )
    for metrics in published["text_classifier_quality"].take(1):
        log.info("The text classifier has a test ROC-AUC of %s", metrics.roc_auc)
    return predictions


def review_predictive_terms(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the unigrams and bigrams most predictive of a negative or a positive review."""
    return TextClassifier.fit(
        review_text_clean(spark, data_dir, stop_words)
    ).predictive_terms()


def _read_reviews_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_reviews"), read_table(
        spark, data_dir, "market_orders"
    )


def _materialize_documents(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str]
) -> DataFrame:
    return materialize(review_text_clean(spark, data_dir, stop_words))


def _materialize_complaints(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str]
) -> DataFrame:
    reviews, orders = _read_reviews_and_orders(spark, data_dir)
    return materialize(
        words.clean_documents(reviews.filter(IS_NEGATIVE), orders, stop_words)
    )
