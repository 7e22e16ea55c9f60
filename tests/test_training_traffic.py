"""Verify that training steps that avoid shuffling wide rows still produce exact results."""

import numpy as np
import pytest
from marketlens.models import metrics
from marketlens.operators.joins import split_by_key_uniqueness
from marketlens.sources.csv_files import read_csv, write_csv
from marketlens.sources.tables import create_small_table
from tests.brute_force import roc_auc
from tests.conftest import session_settings


@pytest.mark.usefixtures("as_if_large")
def test_roc_auc_is_exact_with_ties_across_arrow_batches_and_partitions(spark):
    rng = np.random.default_rng(6)
    scores = np.array(
        [rng.random(400), rng.random(400).round(1), np.full(400, 0.5), np.zeros(400)]
    )
    labels = rng.random(scores.shape) < scores
    rows = [
        (fold, *sample)
        for fold in range(4)
        for sample in zip(labels[fold].tolist(), scores[fold].tolist(), strict=True)
    ]
    predictions_df = create_small_table(
        spark, rows, "fold int, label boolean, probability double"
    ).repartition(5)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        auc_by_fold = dict(metrics.exact_roc_auc(predictions_df, ["fold"]).collect())
    assert auc_by_fold.pop(3) is None
    assert auc_by_fold == pytest.approx(
        {fold: roc_auc(labels[fold], scores[fold]) for fold in range(3)}, abs=1e-12
    )


def test_split_separates_all_rows_with_duplicate_keys(spark):
    df = spark.range(1000).selectExpr(
        "id", "if(id < 2, NULL, string(least(id, 990))) AS key"
    )
    unique_ids, duplicate_ids = (
        {row.id for row in split_df.collect()}
        for split_df in split_by_key_uniqueness(df, "key")
    )
    assert unique_ids == set(range(2, 990)) and duplicate_ids == {
        0,
        1,
        *range(990, 1000),
    }


def test_compressed_csv_round_trip(spark, tmp_path):
    rows = [(1, 'two\nlines, "quoted"'), (2, None)]
    write_csv(
        create_small_table(spark, rows, "id int, note string"),
        f"{tmp_path}/notes",
        compression="gzip",
    )
    assert list(tmp_path.glob("notes/*.csv.gz"))
    assert (
        sorted(
            read_csv(
                spark, f"{tmp_path}/notes", {"id": "int", "note": "string"}
            ).collect()
        )
        == rows
    )
