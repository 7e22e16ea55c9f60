"""Text cleaning, stop word removal and word counts for review comments."""

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from marketlens.functions.expressions import aggregate, project
from marketlens.functions.measures import IS_SCORED, percent
from marketlens.functions.text import content_words
from marketlens.operators.joins import lookup_join
from marketlens.operators.ordering import top_n_per_group
from marketlens.operators.sizing import repartition_if_small

# Common Portuguese function words, followed by domain-specific words that appear regardless of review score.
STOP_WORDS = tuple(
    """que para com não uma por mais como mas foi tem quando está também pelo até isso sem mesmo nem meu minha
    estou você produto compra loja recebi ainda ja nao muito fazer onde porque pra""".split()
)
MIN_TEXT_LENGTH = 6

WORDS = "split(clean_text, ' ')"


def get_extended_stop_words() -> tuple[str, ...]:
    """Return `STOP_WORDS` plus MLlib's Portuguese stop words, for stricter cleaning."""
    return tuple(
        dict.fromkeys(
            [*STOP_WORDS, *StopWordsRemover.loadDefaultStopWords("portuguese")]
        )
    )


def filter_to_known_orders(
    df: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Keep rows whose `order_id` exists in `orders`. `df` must be derived from `reviews`."""
    return lookup_join(
        df, orders.select("order_id"), "order_id", how="left_semi", keys_like=reviews
    )


def clean_documents(
    reviews: DataFrame, orders: DataFrame, stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """Clean scored comments on known orders into `clean_text`, dropping results shorter than `MIN_TEXT_LENGTH`."""
    key_columns = ("review_id", "order_id", "review_score")
    commented_df = reviews.filter(f"{IS_SCORED} AND review_comment_message IS NOT NULL")
    clean_text_expr = (
        f"array_join({content_words('review_comment_message', stop_words)}, ' ')"
    )
    # explode() stops Spark from inlining the expression into the filter below and cleaning each comment twice.
    cleaned_df = project(
        repartition_if_small(commented_df),
        *key_columns,
        clean_text=f"explode(array({clean_text_expr}))",
    )
    matched_df = filter_to_known_orders(
        cleaned_df.filter(f"length(clean_text) >= {MIN_TEXT_LENGTH}"), orders, reviews
    )
    return matched_df.select(*key_columns, "clean_text")


def compute_comment_coverage(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Count reviews of known orders per score, along with the number and percentage that have a comment."""
    scored_df = project(
        reviews.filter(IS_SCORED),
        "order_id",
        "review_score",
        has_text="review_comment_message != ''",
    )
    return aggregate(
        filter_to_known_orders(scored_df, orders, reviews),
        "review_score",
        reviews="count(*)",
        commented="count_if(has_text)",
        commented_pct=percent("has_text"),
    )


def count_documents_per_score(documents: DataFrame) -> dict[int, int]:
    """Return the number of documents for each review score."""
    return dict(documents.groupBy("review_score").count().collect())


def top_words(
    documents: DataFrame, scores: Sequence[int] = (1, 5), top_n: int = 100
) -> DataFrame:
    """Return the `top_n` most frequent words for each of the given review scores."""
    words_df = project(
        documents.filter(col("review_score").isin(*scores)),
        "review_score",
        word=f"explode({WORDS})",
    )
    word_counts_df = aggregate(words_df, "review_score", "word", occurrences="count(*)")
    top_words_df = top_n_per_group(
        word_counts_df,
        ["review_score"],
        [desc("occurrences"), "word"],
        top_n,
        "word_rank",
    )
    return top_words_df.select("review_score", "word_rank", "word", "occurrences")
