"""Helpers for corpus DataFrames, which have `doc_id` and `text` columns and may have others.

Ids may be null or duplicated, so results are joined back on a composite key of the id and a hash of
the text. Rows with the same key are duplicates of one document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from marketlens.operators.sizing import repartition_if_small

# About 100 MB as a hash table. Larger key tables use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000


def text_or_empty(docs: DataFrame) -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(docs["text"].cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and a non-null `text`, with enough partitions to use all cores."""
    texts = repartition_if_small(
        docs.select(
            docs["doc_id"].cast("long").alias("doc_id"),
            text_or_empty(docs).alias("text"),
        )
    )
    return texts.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def document_join_condition(docs: DataFrame, keys: DataFrame) -> Column:
    """Build the condition for joining a corpus to a table keyed by `doc_id` and `text_hash`."""
    return docs["doc_id"].cast("long").eqNullSafe(keys["doc_id"]) & (
        xxhash64(text_or_empty(docs)) == keys["text_hash"]
    )


def join_on_document_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join a corpus to a narrow, materialized key table, broadcasting it when small to avoid shuffling the text."""
    right = broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
    return docs.join(right, document_join_condition(docs, keys), how)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` equals `fold`. Null ids are in every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))
