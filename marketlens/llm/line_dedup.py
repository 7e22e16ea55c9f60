"""Deduplicate boilerplate lines across documents, such as menus and footers, using only SQL expressions.

Aggregations and intermediate joins use only line digests and positions. The full texts are joined
once, at the end, with the short lists of positions to drop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from marketlens.llm import corpus
from marketlens.llm.expressions import WHITESPACE, let, lower_ascii
from marketlens.operators.joins import lookup_join
from marketlens.sources.storage import materialize

MIN_DOCUMENTS = 3
MIN_LINE_CHARS = 20

_DIGEST_BYTES = 16


def shared_line_positions(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the zero-based `positions` of lines to drop, for each affected document."""
    exploded = corpus.select_texts(docs).select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("at", "line")
    )
    trimmed = exploded.withColumn("line", btrim("line", lit(WHITESPACE))).filter(
        length("line") >= min_chars
    )
    digest = substring(unhex(sha2(lower_ascii(col("line")), 256)), 1, _DIGEST_BYTES)
    lines = materialize(
        trimmed.select("doc_id", "text_hash", "at", digest.alias("digest"))
    )

    digest_doc_pairs = lines.select("digest", "doc_id").distinct()
    doc_freqs = digest_doc_pairs.groupBy("digest").agg(
        count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )
    shared_digests = materialize(
        doc_freqs.filter(col("documents") >= min_documents).drop("documents")
    )
    lines_to_drop = lookup_join(lines, shared_digests, "digest", how="inner").filter(
        "NOT doc_id <=> keeper"
    )
    return materialize(
        lines_to_drop.groupBy("doc_id", "text_hash").agg(
            collect_set("at").alias("positions")
        )
    )


def dedup_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_LINE_CHARS
) -> DataFrame:
    """Return each input `row` as a struct, with its deduplicated `kept_text`, original `n_lines` and `n_dropped`.

    Lines are compared after trimming and ASCII lowercasing. A line of at least `min_chars` code points
    that occurs in at least `min_documents` documents is kept only in the document with the largest id.

    Null or empty text counts as one empty line, and all lines of a text may be dropped. Rows with the
    same id count as one document but each produce an output row; a null id sorts below all others.
    Long texts are not truncated, and empty input returns no rows.
    """
    # Never broadcast: the position lists grow with the corpus and are many times larger in memory than on disk.
    drop_positions = shared_line_positions(docs, min_documents, min_chars).hint("merge")
    joined = docs.join(
        drop_positions, corpus.document_join_condition(docs, drop_positions), "left"
    ).select(
        struct(docs["*"]).alias("row"),
        corpus.text_or_empty(docs).alias("text"),
        drop_positions["positions"],
    )
    lines = split("text", "\n")
    positions = col("positions")
    return joined.select(
        "row",
        when(positions.isNull(), col("text"))
        .otherwise(_remove_lines_at(lines, positions))
        .alias("kept_text"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(positions), lit(0)).cast("long").alias("n_dropped"),
    )


def drop_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_LINE_CHARS
) -> DataFrame:
    """Remove shared lines from `text` as in `dedup_lines`, preserving all rows and columns.

    `n_chars` is recomputed if present. Rows with no dropped lines are unchanged, including those with null text.
    """
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    columns = []
    for field in docs.schema:
        value = col("row")[field.name]
        if field.name in updates:
            value = when(
                col("n_dropped") > 0, updates[field.name].cast(field.dataType)
            ).otherwise(value)
        columns.append(value.alias(field.name))
    return dedup_lines(docs, min_documents, min_chars).select(columns)


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    def join_remaining_lines(line_array: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(line_array) - 1), positions
        )
        return array_join(
            transform(remaining_positions, lambda pos: line_array[pos]), "\n"
        )

    return let(lines, join_remaining_lines)
