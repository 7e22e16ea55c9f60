"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, which is materialized as Parquet.
All stages except the last preserve the input schema. See the operator docstrings for how null and
empty texts, null ids and duplicate rows are handled. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import (
    decontamination,
    jobs,
    line_dedup,
    near_dedup,
    packing,
    quality,
)
from marketlens.sources.storage import materialize
from marketlens.sources.tables import read_table_as_stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality.filter_by_quality(
        docs, (*quality.BASE_RULES, *jobs.build_content_rules(spark, docs, sf_dir))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in three or more documents, keeping each in only one document."""
    return line_dedup.drop_shared_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table_as_stored(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into training sequences; `packing.assemble_sequences` concatenates the pieces."""
    packed = packing.pack_pieces(jobs.tokenised_pieces(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces with their token ids."""
    docs = read_table_as_stored(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
