"""Three-stage pipeline from raw CSV files to scored requests; each stage reads the previous stage's output."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.models.search import GRIDS, SEARCH_BUDGET, Grid
from marketlens.models.store import BEST_MODEL, load_trained
from marketlens.plans.inputs import MASTER_TABLE, resolve_output_folder
from marketlens.plans.master import master_orders_from_csv
from marketlens.plans.training import model_training_run
from marketlens.scoring.requests import SINGLE, deduplicate_requests, score_with_trained
from marketlens.sources.storage import find_version, publish, read_published
from marketlens.sources.tables import read_table

log = logging.getLogger(__name__)

REQUEST_SCORES = "request_scores"


def trained_model_scores(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score the single requests in `data_dir` with the trained model in `out_dir` and publish the scores."""
    trained_model = load_trained(spark, f"{out_dir}/{BEST_MODEL}")
    requests_df = deduplicate_requests(
        read_table(spark, data_dir, "scoring_requests"), SINGLE
    )
    return publish(
        score_with_trained(requests_df, trained_model), f"{out_dir}/{REQUEST_SCORES}"
    )


def build_train_score(
    spark: SparkSession,
    raw_dir: str,
    requests_dir: str,
    out_dir: str | None = None,
    grids: Mapping[str, Grid] = GRIDS,
    budget: int = SEARCH_BUDGET,
) -> DataFrame:
    """Build the master table from CSV, train and save a model, and score the single requests with it.

    An interrupted run resumes at the first stage whose output is missing from `out_dir`.
    """
    output_folder = resolve_output_folder(spark, out_dir, "build_train_score")
    stages = {
        MASTER_TABLE: lambda: master_orders_from_csv(spark, raw_dir, output_folder),
        BEST_MODEL: lambda: model_training_run(
            spark, output_folder, output_folder, grids, budget
        ),
        REQUEST_SCORES: lambda: trained_model_scores(
            spark, requests_dir, output_folder
        ),
    }
    is_up_to_date = True
    for output_name, run_stage in stages.items():
        is_up_to_date = (
            is_up_to_date
            and find_version(spark, f"{output_folder}/{output_name}") is not None
        )
        if is_up_to_date:
            log.info("Keeping the stored %s", output_name)
        else:
            run_stage()
    return read_published(spark, f"{output_folder}/{REQUEST_SCORES}")
