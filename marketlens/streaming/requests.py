"""Streaming jobs that score incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.expressions import aggregate, derive
from marketlens.models.risk_model import RiskModel
from marketlens.scoring.requests import (
    BATCH,
    SINGLE,
    deduplicate_requests,
    score_records,
)
from marketlens.sources.schemas import ddl
from marketlens.sources.tables import create_small_table
from marketlens.streaming.runner import start
from marketlens.streaming.upserts import UpsertTable

RESULTS = "results"
SUPPORT_QUEUE = "support_queue"
QUARANTINE = "quarantine"

_ROUTES = {
    RESULTS: "order_index IS NOT NULL",
    SUPPORT_QUEUE: "risk_tier = 'HIGH'",
    QUARANTINE: "failed",
}
_RESULT_COLUMNS = {
    "request_id": "bigint",
    "order_index": "int",
    "received_at": "timestamp_ntz",
    "failed": "boolean",
    "risk_probability": "double",
    "risk_tier": "string",
}
_ROUTED_COLUMNS = _RESULT_COLUMNS | {
    "errors": "array<string>",
    "body": "string",
    "route": "string",
}


def start_scoring(
    requests: DataFrame, model: RiskModel, location: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and score requests, then route the records to the results, support queue and quarantine.

    The routes are partitions of a single file sink, so each batch commits atomically across all three.
    """
    route_exprs = ", ".join(
        f"if({condition}, '{route}', NULL)" for route, condition in _ROUTES.items()
    )
    scored_df = derive(
        score_records(deduplicate_requests(requests, SINGLE, BATCH), model),
        body="if(failed, body, NULL)",
    )
    routed_df = (
        derive(scored_df, route=f"explode(array({route_exprs}))")
        .filter("route IS NOT NULL")
        .select(*_ROUTED_COLUMNS)
    )
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", f"{location}/records")
    )
    return start(requests.sparkSession, writer, location, interval)


def read_route(spark: SparkSession, location: str, route: str) -> DataFrame:
    """Read the committed rows for a route. Quarantined rows also include their errors and request body."""
    df = (
        spark.read.schema(ddl(_ROUTED_COLUMNS))
        .parquet(f"{location}/records")
        .filter(f"route = '{route}'")
    )
    return df.drop("route") if route == QUARANTINE else df.select(*_RESULT_COLUMNS)


def daily_tiers(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Compute the count and mean probability of single requests by day and risk tier, in batch or streaming."""
    return aggregate(
        score_records(deduplicate_requests(requests, SINGLE), model),
        "date(received_at) AS day",
        "coalesce(risk_tier, 'REJECTED') AS outcome",
        requests="count(*)",
        avg_probability="avg(probability)",
    )


def start_daily_tiers(
    requests: DataFrame,
    model: RiskModel,
    table: UpsertTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream `daily_tiers` into the table, upserting only the days and outcomes that each batch changes."""
    counts_df = daily_tiers(requests, model)
    table.create_if_missing(
        create_small_table(table.spark, [], counts_df.schema.toDDL())
    )
    writer = counts_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(table.spark, writer, table.location, interval)
