"""Compare the topic model and text classifier with dense NumPy reference implementations."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from marketlens.plans import review_text as jobs
from marketlens.sources.storage import materialize, read_published
from marketlens.sources.tables import create_small_table
from marketlens.text.classifier import TextClassifier
from marketlens.text.tfidf import Vocabulary
from marketlens.text.topics import ComplaintTopics
from marketlens.text.words import get_extended_stop_words
from tests.brute_force import run_reference_query, fit_logistic_regression, roc_auc


def dense_tfidf(texts, vocab_size, with_pairs):
    documents = [text.split() for text in texts]
    term_counts = [
        Counter(tokens + with_pairs * list(map(" ".join, pairwise(tokens))))
        for tokens in documents
    ]
    doc_freq = Counter(term for counts in term_counts for term in counts)
    corpus_freq = Counter()
    for counts in term_counts:
        corpus_freq.update(counts)
    eligible_terms = (
        term for term in corpus_freq if 5 <= doc_freq[term] <= 0.8 * len(term_counts)
    )
    vocabulary = sorted(eligible_terms, key=lambda term: (-corpus_freq[term], term))[
        :vocab_size
    ]
    idf = np.array(
        [
            math.log((1 + len(term_counts)) / (1 + doc_freq[term])) + 1
            for term in vocabulary
        ]
    )
    weights = (
        np.array([[counts[term] for term in vocabulary] for counts in term_counts])
        * idf
    )
    return vocabulary, weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(
        min=1e-12
    )


def relative_explained_variance(weights, factor):
    """Return the variance explained by NMF with `factor` held fixed, relative to the best rank-5 approximation."""
    coefficients = np.ones((len(weights), len(factor)))
    for _ in range(500):
        coefficients *= (weights @ factor.T) / (
            coefficients @ (factor @ factor.T) + 1e-12
        )
    explained_variance = np.sum(weights**2) - np.sum(
        (weights - coefficients @ factor) ** 2
    )
    return explained_variance / np.sum(
        np.linalg.svd(weights, compute_uv=False)[:5] ** 2
    )


@pytest.fixture(scope="module")
def classifier(spark, small_dir):
    return TextClassifier.fit(materialize(jobs.review_text_clean(spark, small_dir)))


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_topic_model_is_close_to_optimal_low_rank_approximation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    complaints_pdf = run_reference_query("review_text_clean", data_dir).query(
        "review_score <= 2"
    )
    vocabulary, weights = dense_tfidf(complaints_pdf.clean_text, 1000, with_pairs=False)
    terms_pdf = jobs.complaint_topics(spark, data_dir).toPandas()
    components = terms_pdf.pivot(index="topic", columns="term", values="weight")
    assert sorted(components) == sorted(vocabulary) and terms_pdf.weight.min() >= 0
    assert (
        relative_explained_variance(weights, components[vocabulary].to_numpy()) > 0.93
    )
    sorted_terms_pdf = terms_pdf.sort_values(
        ["topic", "weight", "term"], ascending=[True, False, True]
    )
    assert sorted_terms_pdf.term_rank.tolist() == 5 * list(
        range(1, len(vocabulary) + 1)
    )


def test_topic_assignment(spark, small_dir, tmp_path):
    complaints_pdf = run_reference_query("review_text_clean", small_dir).query(
        "review_score <= 2"
    )
    assignments_pdf = jobs.complaint_topic_assignment(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    assert Counter(assignments_pdf.review_id) == Counter(complaints_pdf.review_id)
    assert (
        assignments_pdf.dominant_topic
        == np.stack(assignments_pdf.topic_weights).argmax(axis=1) + 1
    ).all()

    joined_pdf = assignments_pdf.merge(
        complaints_pdf.drop_duplicates(
            ["review_id", "order_id", "review_score"], keep=False
        )
    )
    _, weights = dense_tfidf(joined_pdf.clean_text, 1000, with_pairs=False)
    assert (
        relative_explained_variance(weights.T, np.stack(joined_pdf.topic_weights).T)
        > 0.93
    )
    overview = read_published(spark, f"{tmp_path}/complaint_topic_overview").collect()
    assert {row.topic: row.reviews for row in overview} == Counter(
        assignments_pdf.dominant_topic
    )
    assert all(len(row.top_words) == 10 for row in overview)


def test_topic_model_with_fewer_terms_than_topics(spark):
    rows = [
        ("r", "o", 1, text) for text in ["atraso"] * 6 + ["quebrado"] * 5 + ["raro"]
    ]
    documents_df = create_small_table(
        spark,
        rows,
        "review_id string, order_id string, review_score int, clean_text string",
    )
    mixture_counts = Counter(
        tuple(row.topic_weights)
        for row in ComplaintTopics.fit(documents_df).assignments().collect()
    )
    assert (
        sorted(mixture_counts.values()) == [1, 5, 6] and mixture_counts[(0.0,) * 5] == 1
    )


def test_classifier_matches_reference_logistic_regression_on_same_split(classifier):
    documents_pdf = classifier.documents.toPandas()
    vocabulary, weights = dense_tfidf(documents_pdf.clean_text, 3000, with_pairs=True)
    labels = documents_pdf.is_negative.to_numpy()
    train_mask = (documents_pdf.split == "train").to_numpy()
    assert (
        np.bincount(labels[~train_mask]).tolist()
        == np.ceil(np.bincount(labels) / 5).tolist()
    )
    sample_weights = (train_mask.sum() / (2 * np.bincount(labels[train_mask])))[
        labels[train_mask]
    ]
    intercept, *coefficients = fit_logistic_regression(
        weights[train_mask], labels[train_mask], sample_weights
    )

    expected_coefficients = dict(zip(vocabulary, coefficients, strict=True))
    assert dict(classifier.coefficients().collect()) == pytest.approx(
        expected_coefficients, abs=0.01
    )
    sort_keys = ["review_id", "order_id", "probability"]
    expected_pdf = documents_pdf.assign(
        probability=1 / (1 + np.exp(-intercept - weights @ coefficients))
    ).sort_values(sort_keys)
    predictions_pdf = classifier.predictions().toPandas().sort_values(sort_keys)
    np.testing.assert_allclose(
        predictions_pdf.probability, expected_pdf.probability, atol=0.002
    )

    top_coefficients = [
        row.coefficient for row in sorted(classifier.predictive_terms().collect())
    ]
    assert top_coefficients == pytest.approx(
        sorted(coefficients)[:-16:-1] + sorted(coefficients)[:15], abs=0.01
    )


def test_text_report_matches_fitted_models(spark, small_dir, classifier, tmp_path):
    master_pdf = run_reference_query("master_orders_build", small_dir)
    texts_pdf = run_reference_query("review_text_clean", small_dir)
    coefficients = dict(classifier.coefficients().collect())
    test_pdf = classifier.predictions().where("split = 'test'").toPandas()
    assert tuple(jobs.review_text_report(spark, small_dir, str(tmp_path)).first()) == (
        len(master_pdf),
        (
            master_pdf.review_score.notna()
            & (master_pdf.review_comment_message.fillna("") != "")
        ).sum(),
        len(texts_pdf),
        pytest.approx(100 * len(texts_pdf) / len(master_pdf)),
        (texts_pdf.review_score <= 2).sum(),
        5,
        max(coefficients, key=coefficients.get),
        min(coefficients, key=coefficients.get),
        pytest.approx(roc_auc(test_pdf.is_negative, test_pdf.probability)),
    )
    assert len(list(tmp_path.iterdir())) == 7


def test_text_report_without_reviews(spark, empty_dir):
    assert tuple(jobs.review_text_report(spark, empty_dir).first()) == (
        0,
        0,
        0,
        None,
        0,
        0,
        "N/A",
        "N/A",
        None,
    )


def test_vocabulary_frequency_bounds_are_inclusive_and_ties_break_alphabetically(spark):
    texts = [
        "sempre quase zelo bom",
        "sempre quase zelo bom",
        "sempre quase",
        "sempre quase",
        "sempre raro",
    ]
    documents_df = create_small_table(
        spark, [(text,) for text in texts], "clean_text string"
    )
    assert Vocabulary.fit(documents_df, 5, size=2, min_documents=2).terms == (
        "quase",
        "bom",
    )


def test_stop_words_are_configurable(spark, awkward_dir):
    def get_distinct_words(stop_words):
        rows = jobs.review_text_clean(spark, awkward_dir, stop_words).collect()
        return {word for row in rows for word in row.clean_text.split()}

    assert "para" in get_distinct_words(())
    assert not get_distinct_words(get_extended_stop_words()) & set(
        get_extended_stop_words()
    )


def test_classifier_job_predicts_held_out_reviews(spark, small_dir, tmp_path):
    predictions_pdf = jobs.review_text_classifier(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    assert Counter(predictions_pdf.review_id) == Counter(
        run_reference_query("review_text_clean", small_dir).review_id
    )
    assert (predictions_pdf.prediction == (predictions_pdf.probability >= 0.5)).all()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    metrics_df = read_published(spark, f"{tmp_path}/text_classifier_quality")
    assert (
        pytest.approx(metrics_df.first().roc_auc)
        == roc_auc(test_pdf.is_negative, test_pdf.probability)
        > 0.8
    )


def test_stop_words_are_excluded_from_top_words(spark, small_dir, classifier):
    def get_top_words(stop_words):
        topics = jobs.complaint_topic_overview(spark, small_dir, stop_words).collect()
        terms = jobs.review_predictive_terms(spark, small_dir, stop_words).collect()
        assert len(topics) == 5 and Counter(row.side for row in terms) == {
            "negative": 15,
            "positive": 15,
        }
        return {word for row in topics for word in row.top_words} | {
            word for row in terms for word in row.term.split()
        }

    baseline_words = {
        word
        for row in classifier.predictive_terms().collect()
        for word in row.term.split()
    }
    assert not get_top_words(sorted(baseline_words)) & baseline_words
