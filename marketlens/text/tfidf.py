"""TF-IDF vectors over a vocabulary of fixed maximum size.

Only term counts are shuffled. Once the vocabulary is fitted, documents are vectorised without a shuffle.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, unwrap_udt

from marketlens.functions.expressions import aggregate, derive, project, text_literal
from marketlens.functions.text import bigrams
from marketlens.operators.ordering import top_n_per_group
from marketlens.text.words import WORDS

MAX_DOCUMENT_SHARE = 0.8

# Terms contain only letters and spaces, so this character never appears in a term.
_TERM_PLACEHOLDER = "|"


@dataclass(frozen=True)
class Vocabulary:
    """The selected terms, their inverse document frequencies, and whether bigrams are included."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]
    with_pairs: bool

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        total: int,
        size: int,
        min_documents: int,
        with_pairs: bool = False,
    ) -> Self:
        """Select the `size` most frequent terms within the document frequency bounds, given `total` documents.

        MLlib's estimators are not used because they break ties arbitrarily and smooth the IDF differently.
        """
        tokenized_df = project(
            _with_terms(documents, with_pairs),
            "terms",
            distinct_terms="array_distinct(terms)",
        )
        exploded_df = derive(
            tokenized_df, distinct_count="size(distinct_terms)"
        ).selectExpr(
            "distinct_count", "posexplode(distinct_terms || terms) AS (place, term)"
        )
        term_counts_df = aggregate(
            exploded_df,
            "term",
            documents="count_if(place < distinct_count)",
            occurrences="count_if(place >= distinct_count)",
        )
        eligible_df = term_counts_df.filter(
            f"documents BETWEEN {min_documents} AND {MAX_DOCUMENT_SHARE} * {total}"
        )
        # Collecting via Arrow merges the per-partition top terms on an executor before they reach the driver.
        top_terms = (
            eligible_df.orderBy(desc("occurrences"), "term")
            .limit(size)
            .toArrow()
            .to_pydict()
        )
        idf = (
            math.log((1 + total) / (1 + doc_freq)) + 1
            for doc_freq in top_terms["documents"]
        )
        return cls(tuple(top_terms["term"]), tuple(idf), with_pairs)

    def with_vectors(self, documents: DataFrame) -> DataFrame:
        """Add the sparse vector columns `counts` and `features` (TF-IDF, L2-normalised unless all zero)."""
        # MLlib rejects an empty vocabulary; a placeholder term that never occurs gives equivalent vectors.
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(self.terms or [_TERM_PLACEHOLDER]), "terms", "counts"
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf or [0.0]),
            inputCol="counts",
            outputCol="raw",
        )
        normalizer = Normalizer(inputCol="raw", outputCol="features")
        counts_df = vectorizer.transform(_with_terms(documents, self.with_pairs))
        return normalizer.transform(idf_scaler.transform(counts_df)).drop(
            "terms", "raw"
        )

    def term_weights(self, documents: DataFrame) -> DataFrame:
        """Explode each document into one row per vocabulary term it contains, adding `term`, `term_count` and `weight`."""
        vectors_df = self.with_vectors(documents)
        unwrapped_df = vectors_df.withColumns(
            {name: unwrap_udt(name) for name in ("counts", "features")}
        )
        explode_expr = "inline(arrays_zip(counts.indices, counts.values, features.values)) AS (id, uses, weight)"
        exploded_df = unwrapped_df.selectExpr(*documents.columns, explode_expr)
        terms_expr = f"split({text_literal(_TERM_PLACEHOLDER.join(self.terms))}, '[{_TERM_PLACEHOLDER}]')"
        return project(
            exploded_df,
            *documents.columns,
            term=f"{terms_expr}[id]",
            term_count="bigint(uses)",
            weight="weight",
        )


def fit_phrase_vocabulary(documents: DataFrame, total: int) -> Vocabulary:
    """Fit the unigram and bigram vocabulary used to vectorise whole reviews."""
    return Vocabulary.fit(documents, total, size=3000, min_documents=5, with_pairs=True)


def distinguishing_terms(
    documents: DataFrame, counts_by_score: dict[int, int], top_n: int = 15
) -> DataFrame:
    """Return the words whose mean TF-IDF differs most between one-star and five-star reviews, in each direction."""
    vocabulary = Vocabulary.fit(
        documents, sum(counts_by_score.values()), size=500, min_documents=10
    )
    means_df = aggregate(
        vocabulary.term_weights(documents),
        "term",
        mean_one_star=f"try_divide(sum(if(review_score = 1, weight, 0)), {counts_by_score.get(1, 0)})",
        mean_five_star=f"try_divide(sum(if(review_score = 5, weight, 0)), {counts_by_score.get(5, 0)})",
    )
    differences_df = derive(
        means_df, difference="mean_one_star - mean_five_star"
    ).filter("difference IS NOT NULL")
    return top_and_bottom_terms(
        differences_df, "difference", "one_star", "five_star", top_n
    )


def top_and_bottom_terms(
    terms_df: DataFrame, metric: str, top_label: str, bottom_label: str, top_n: int
) -> DataFrame:
    """Rank the highest and lowest `top_n` terms by `metric`, labelling each group in the `side` column."""
    labelled_df = derive(
        terms_df, side=f"explode(array('{top_label}', '{bottom_label}'))"
    )
    order_by = [expr(f"if(side = '{top_label}', -{metric}, {metric})"), "term"]
    return top_n_per_group(labelled_df, ["side"], order_by, top_n, "term_rank").select(
        "side", "term_rank", *terms_df.columns
    )


def _with_terms(documents: DataFrame, with_pairs: bool) -> DataFrame:
    tokenized_df = derive(documents, terms=WORDS)
    return (
        derive(tokenized_df, terms=f"terms || {bigrams('terms')}")
        if with_pairs
        else tokenized_df
    )
