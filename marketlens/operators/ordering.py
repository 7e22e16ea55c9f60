"""Ranks and running totals over groups that are too large for one task.

A plain window sorts each group in a single task. Here rows are range-partitioned into blocks: windows
run within each block, and the results are offset by the totals of the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from marketlens.functions.expressions import aggregate
from marketlens.sources.storage import materialize

BLOCK = "_block"

Order = Sequence[Column | str]


def running_totals(
    rows: DataFrame, groups: Sequence[str], order: Order, **measures: str
) -> DataFrame:
    """Add each measure's inclusive running total as `<name>` and its group total as `<name>_total`.

    Measures must not be null. Rows that tie in `order` share a block, so pre-aggregate large
    sets of ties or add a tiebreaker.
    """
    partitioned_df = rows.repartitionByRange(*groups, *order).withColumn(
        BLOCK, spark_partition_id()
    )
    # Range boundaries come from a sample, so materialize the blocks before reading them twice.
    blocks_df = materialize(partitioned_df)
    return running_totals_by_block(
        blocks_df, max(1, len(blocks_df.inputFiles())), groups, order, **measures
    )


def running_totals_by_block(
    rows: DataFrame,
    num_blocks: int,
    groups: Sequence[str],
    order: Order,
    **measures: str,
) -> DataFrame:
    """Compute `running_totals` for rows whose `BLOCK` id increases in sort order from 0 to about `num_blocks`.

    Only a few groups may span multiple blocks.
    """
    keys = [*groups, BLOCK]
    partition_clause = f"PARTITION BY {', '.join(groups)}" if groups else ""
    block_sums_df = aggregate(
        rows, *keys, **{name: f"sum({measure})" for name, measure in measures.items()}
    )
    # Groups contained in one block need no offset, which leaves only a few rows per block.
    offsets_df = block_sums_df.selectExpr(
        *(f"{key} AS {key}_carried" for key in keys),
        f"count(*) OVER ({partition_clause}) > 1 AS _spans_blocks",
        *(
            f"sum({name}) OVER ({partition_clause} ORDER BY {BLOCK}) - {name} AS {name}_before"
            for name in measures
        ),
        *(
            f"sum({name}) OVER ({partition_clause}) - {name} AS {name}_elsewhere"
            for name in measures
        ),
    ).filter("_spans_blocks")

    window = Window.partitionBy(*keys).orderBy(*order)
    running, unbounded = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    totals = []
    for name, measure in measures.items():
        sum_expr = expr(f"sum({measure})")
        totals.append(
            (sum_expr.over(running) + expr(f"coalesce({name}_before, 0)")).alias(name)
        )
        totals.append(
            (sum_expr.over(unbounded) + expr(f"coalesce({name}_elsewhere, 0)")).alias(
                f"{name}_total"
            )
        )
    # Use null-safe equality, or Spark would add a null filter to one side and stop reusing the shared input.
    join_condition = expr(" AND ".join(f"{key} <=> {key}_carried" for key in keys))
    # Assign one block per partition; hash partitioning would give some several blocks and leave others empty.
    joined_df = rows.repartitionById(num_blocks, BLOCK).join(
        broadcast(offsets_df), join_condition, "left"
    )
    return joined_df.select(*(name for name in rows.columns if name != BLOCK), *totals)


def with_row_number(
    rows: DataFrame, order: Order, output_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, in the given order."""
    return running_totals(rows, groups, order, **{output_col: "1"}).drop(
        f"{output_col}_total"
    )


def top_n(rows: DataFrame, order: Order, n: int, rank_col: str) -> DataFrame:
    """Return the first `n` rows in the given order, with a 1-based row number as the first column."""
    top_df = rows.orderBy(*order).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def top_n_per_group(
    rows: DataFrame, groups: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number.

    Spark also applies the group limit before the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")
