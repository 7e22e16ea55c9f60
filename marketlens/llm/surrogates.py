"""Pseudonymize personal data with realistic surrogates, using only SQL expressions.

Each distinct entity in the corpus maps to one keyed surrogate, so its mentions stay consistent
regardless of formatting. A surrogate that collides with a real value or another surrogate is
regenerated, so distinct entities stay distinct. Common given names are permuted within their script
and gender, which is collision-free; the gender of other given names is inferred from the titles that
precede them in the corpus. Only documents containing personal data are shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from marketlens.llm import personal_data, surrogate_values
from marketlens.operators.joins import lookup_join
from marketlens.operators.sizing import repartition_if_small
from marketlens.sources.storage import materialize

MAX_ATTEMPTS = 64


class SurrogatesExhaustedError(RuntimeError):
    """Raised when the corpus has too many values of one type to assign each a unique surrogate."""


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text` and ordered `replacements` (`kind`, `surrogate`).

    The result is deterministic for a given corpus and key. Keep the key secret, and note that it appears in
    query plans. The original text segments remain in the shared scratch directory until the application ends.

    Texts without personal data, including null and empty ones, are unchanged, and long texts are never
    truncated. Null ids are preserved, duplicate rows each get the same result, other columns are ignored,
    and empty input returns no rows.
    """
    input_docs = repartition_if_small(
        docs.select(
            docs["doc_id"].cast("long").alias("doc_id"),
            docs["text"].cast("string").alias("text"),
        )
    )
    segments = inline(array(personal_data.split_at_mentions(col("text"))))
    parsed = materialize(
        input_docs.select(
            monotonically_increasing_id().alias("row"), "doc_id", segments
        )
    )

    kind, mention = col("kind"), col("mention")
    classified = parsed.select(
        "row", posexplode("mentions").alias("at", "mention")
    ).withColumn("kind", personal_data.classify_mention(mention))
    entity = struct(
        "kind", personal_data.normalize_mention(kind, mention).alias("value")
    )
    mentions = materialize(
        classified.select("row", "at", "mention", entity.alias("entity"))
    )
    people = parsed.select(explode("people").alias("person"))
    surrogate_lookup = assign_surrogates(
        _infer_name_genders(mentions.select("entity.*").distinct(), people), key
    )

    # A single string join key lets the join detect skewed entities and spread them across partitions.
    keyed_mentions = mentions.withColumn(
        "name", concat_ws(":", "entity.kind", "entity.value")
    )
    is_gendered = kind.isin(personal_data.FEMALE_NAME, personal_data.MALE_NAME)
    join_key = concat_ws(
        ":", when(is_gendered, personal_data.FAMILY_NAME).otherwise(kind), "value"
    )
    joined = lookup_join(
        keyed_mentions,
        surrogate_lookup.select(join_key.alias("name"), "kind", "surrogate"),
        "name",
    )
    replacement = struct(
        kind,
        surrogate_values.match_mention_format(kind, mention, col("surrogate")).alias(
            "surrogate"
        ),
    )
    sorted_replacements = sort_array(collect_list(struct("at", "written")))["written"]
    row_replacements = (
        joined.select("row", "at", replacement.alias("written"))
        .groupBy("row")
        .agg(sorted_replacements.alias("replacements"))
    )

    rewritten_text = array_join(
        zip_with(
            "gaps",
            "replacements.surrogate",
            lambda gap, surrogate: concat_ws("", gap, surrogate),
        ),
        "",
    )
    affected_docs = parsed.filter("size(mentions) > 0").join(row_replacements, "row")
    rewritten_docs = affected_docs.select(
        "doc_id", rewritten_text.alias("text"), "replacements"
    )
    return rewritten_docs.union(
        parsed.filter("size(mentions) = 0").selectExpr("doc_id", "gaps[0]", "array()")
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a `surrogate` to distinct entities (`kind`, `value`). On a collision, the smallest entity keeps it and the rest retry."""
    pending = materialize(entities)
    is_known_name = col("surrogate").isin(*surrogate_values.given_name_surrogates(key))
    used_values = pending.select(col("value").alias("taken"))
    assigned = []
    for attempt in range(MAX_ATTEMPTS):
        candidate_expr = surrogate_values.generate_candidate(
            col("kind"), col("value"), key, attempt
        )
        candidates = materialize(pending.withColumn("surrogate", candidate_expr))
        is_generated = col("kind") != personal_data.GIVEN_NAME
        eligible = candidates.filter(~(is_generated & is_known_name))
        available = eligible.join(
            used_values, is_generated & expr("surrogate = taken"), "left_anti"
        )
        deduplicated = available.groupBy("surrogate").agg(
            F.min(struct("kind", "value")).alias("entity")
        )
        assigned.append(materialize(deduplicated.select("entity.*", "surrogate")))
        pending = materialize(
            pending.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
        used_values = used_values.union(assigned[-1].select("surrogate"))
    raise SurrogatesExhaustedError(
        f"{pending.count()} entities found no free stand-in in {MAX_ATTEMPTS} attempts"
    )


def _infer_name_genders(entities: DataFrame, people: DataFrame) -> DataFrame:
    """Reclassify presumed family names as female or male given names by majority vote of their titles."""
    votes = people.select(
        inline(array(personal_data.gender_vote(col("person"))))
    ).dropna()
    net_votes = (
        votes.groupBy("value")
        .agg(F.sum("vote").alias("lead"))
        .withColumn("kind", lit(personal_data.FAMILY_NAME))
    )
    inferred_kind = when(col("lead") > 0, personal_data.FEMALE_NAME).when(
        col("lead") < 0, personal_data.MALE_NAME
    )
    return entities.join(net_votes, ["kind", "value"], "left").select(
        coalesce(inferred_kind, "kind").alias("kind"), "value"
    )
