"""Persistence for exported models, and for trained models saved with their preprocessor and a node table."""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from marketlens.features.encoding import CategoryEncoder
from marketlens.features.matrix import FeaturePreprocessor
from marketlens.features.scaling import Scaler
from marketlens.models import risk_model
from marketlens.models.risk_model import LEAF, Node, RiskModel, StoredTrees, Tree
from marketlens.operators.sizing import estimate_partition_count
from marketlens.session import run_concurrently
from marketlens.sources.schemas import TABLES, ddl
from marketlens.sources.storage import (
    exists,
    find_version,
    materialize,
    new_version,
    read_metadata,
    write_metadata,
)
from marketlens.sources.tables import (
    read_table_as_stored,
    create_small_table,
    table_path,
)

BEST_MODEL = "best_model"
LINEAR_MODEL = "linear_model"

# Exported models may omit `link`, which defaults to 'logit'.
_MODEL_COLUMNS = ddl(TABLES["saved_models"] | {"link": "string"})
_FEATURE_COLUMNS = "feature_index int, feature string, fill_value double, mean double, deviation double"
_NODE_COLUMNS = (
    "tree int, node int, feature string, threshold double, left_node int, right_node int,"
    " leaf_value double, cover bigint, gain double"
)


class ModelNotFoundError(LookupError):
    """Raised when the requested model has not been saved."""


class TrainedModel(NamedTuple):
    """A model with its feature preprocessor and model family name."""

    model: RiskModel
    recipe: FeaturePreprocessor
    family: str

    def unscaled(self) -> RiskModel:
        """Return an equivalent model that takes unscaled features, as exported models do."""
        scaler = self.recipe.scaler
        model = replace(self.model, input_means=scaler.means)
        means = np.array(
            [scaler.means.get(name) or 0.0 for name in model.feature_names]
        )
        stddevs = np.array(
            [scaler.deviations.get(name) or 1.0 for name in model.feature_names]
        )

        def unscale_thresholds(trees: tuple[Tree, ...]) -> tuple[Tree, ...]:
            return tuple(
                replace(
                    tree,
                    threshold=tree.threshold * stddevs[tree.feature]
                    + means[tree.feature],
                )
                for tree in trees
            )

        if isinstance(model.trees, StoredTrees):
            trees = replace(
                model.trees,
                load=lambda span: unscale_thresholds(model.trees.load(span)),
                rows=None,
            )
        else:
            trees = unscale_thresholds(model.trees)
        if not model.coefficients:
            return replace(model, trees=trees)
        coefficients = model.coefficients / stddevs
        intercept = float(model.intercept - coefficients @ means)
        return replace(
            model,
            intercept=intercept,
            coefficients=tuple(coefficients.tolist()),
            trees=trees,
        )


def read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `saved_models` table, which has one row per model."""
    path = table_path(data_dir, "saved_models")
    if not exists(spark, path):
        raise ModelNotFoundError(f"There are no saved models at {path}")
    return spark.read.schema(_MODEL_COLUMNS).parquet(path)


def is_model_path(name: str) -> bool:
    """Return whether `name` is the path of a trained model, such as `<out_dir>/best_model`."""
    return "/" in name


def read_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named model's row from the `saved_models` table."""
    model_df = read_models(spark, data_dir).filter(col("model_name") == name)
    if model_df.isEmpty():
        raise _model_not_found_error(name, data_dir)
    return model_df


def load_model(spark: SparkSession, data_dir: str, name: str = BEST_MODEL) -> RiskModel:
    """Load a model that takes unscaled features: an exported model by name, or a trained model by path."""
    if is_model_path(name):
        return load_trained(spark, name).unscaled()
    model_row = read_models(spark, data_dir).filter(col("model_name") == name).toArrow()
    if not len(model_row):
        raise _model_not_found_error(name, data_dir)
    return _model_from_row(model_row)


def load_all_models(spark: SparkSession, data_dir: str) -> dict[str, RiskModel]:
    """Load every model in the `saved_models` table, keyed by name."""
    rows = read_models(spark, data_dir).toArrow()
    return {
        name: _model_from_row(rows.slice(index, 1))
        for index, name in enumerate(rows["model_name"].to_pylist())
    }


def build_node_table(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Return one row per tree node. Split fields are null for leaves, and `leaf_value` is null for splits."""
    trees, names = model.trees, model.feature_names
    if not isinstance(trees, StoredTrees):
        return _node_rows(spark, trees, names)
    if trees.rows is not None:
        return trees.rows
    batch_dfs = (
        materialize(_node_rows(spark, trees.load(span), names, span.start))
        for span in trees.spans
    )
    return reduce(DataFrame.union, batch_dfs)


def collect_forest(
    spark: SparkSession, trees: Iterable[Tree], names: tuple[str, ...]
) -> tuple[Tree, ...] | StoredTrees:
    """Collect trees as they are trained, spilling full batches to scratch tables. Small forests stay in memory."""
    batch_dfs, batch, start, num_nodes = {}, [], 0, 0
    for tree in trees:
        batch.append(tree)
        if (num_nodes := num_nodes + len(tree.feature)) >= risk_model.BATCH_NODES:
            batch_dfs[range(start, start + len(batch))] = materialize(
                _node_rows(spark, batch, names, start)
            )
            batch, start, num_nodes = [], start + len(batch), 0
    if not batch_dfs:
        return tuple(batch)
    if batch:
        batch_dfs[range(start, start + len(batch))] = materialize(
            _node_rows(spark, batch, names, start)
        )
    nodes_df = reduce(DataFrame.union, batch_dfs.values())
    return StoredTrees(
        tuple(batch_dfs), lambda span: _load_trees(batch_dfs[span], names), nodes_df
    )


def _node_rows(
    spark: SparkSession, trees: Sequence[Tree], names: tuple[str, ...], start: int = 0
) -> DataFrame:
    """Convert trees to node rows. Trees are serialized as compact arrays and expanded only on the executors."""

    def to_record_batch(tree_id: int, arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
        tree = Tree(**arrays)
        is_leaf = tree.feature == LEAF
        num_nodes = len(tree.feature)
        return pa.record_batch(
            {
                "tree": np.full(num_nodes, tree_id, np.int32),
                "node": np.arange(num_nodes, dtype=np.int32),
                "feature": pa.array(names).take(pa.array(tree.feature, mask=is_leaf)),
                "threshold": pa.array(tree.threshold, pa.float64(), mask=is_leaf),
                "left_node": pa.array(tree.left, pa.int32(), mask=is_leaf),
                "right_node": pa.array(tree.right, pa.int32(), mask=is_leaf),
                "leaf_value": pa.array(tree.value, pa.float64(), mask=~is_leaf),
                "cover": pa.array(tree.cover, pa.int64()),
                "gain": pa.array(tree.gain, pa.float64(), mask=is_leaf),
            }
        )

    def expand_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(*pickle.loads(tree.as_py()))
            for batch in batches
            for tree in batch["numbered_tree"]
        )

    if not trees:
        return create_small_table(spark, [], _NODE_COLUMNS)
    num_partitions = min(
        len(trees),
        estimate_partition_count(spark, sum(len(tree.feature) for tree in trees)),
    )
    pickled = [
        (pickle.dumps((tree_id, vars(tree))),)
        for tree_id, tree in enumerate(trees, start)
    ]
    trees_rdd = spark.sparkContext.parallelize(pickled, num_partitions)
    return spark.createDataFrame(trees_rdd, "numbered_tree binary").mapInArrow(
        expand_trees, _NODE_COLUMNS
    )


def build_feature_table(
    spark: SparkSession, preprocessor: FeaturePreprocessor
) -> DataFrame:
    """Return one row per feature, in order, with its fill value and scaling parameters."""
    scaler = preprocessor.scaler
    rows = [
        (
            index,
            name,
            preprocessor.medians.get(name),
            scaler.means.get(name),
            scaler.deviations.get(name),
        )
        for index, name in enumerate(preprocessor.feature_names)
    ]
    return create_small_table(spark, rows, _FEATURE_COLUMNS).coalesce(1)


def save_trained(
    spark: SparkSession,
    trained: TrainedModel,
    model_path: str,
    **extra_tables: DataFrame,
) -> None:
    """Overwrite the model at `model_path`, publishing it atomically with its preprocessor and any `extra_tables`."""
    model = trained.model
    encoder = trained.recipe.encoder
    tables = {
        "nodes": build_node_table(spark, model),
        "features": build_feature_table(spark, trained.recipe),
        "rates": encoder.rates,
    }
    metadata = {
        "family": trained.family,
        "model": {
            name: getattr(model, name) for name in ("intercept", "coefficients", "link")
        },
        "encoder": {
            name: getattr(encoder, name)
            for name in ("indicator_levels", "encoded_features", "overall_rate")
        },
    }
    with new_version(spark, model_path) as folder:
        writes = (
            partial(df.write.parquet, table_path(folder, name))
            for name, df in (tables | extra_tables).items()
        )
        run_concurrently(spark, writes)
        write_metadata(spark, f"{folder}/model.json", metadata)


def read_trained_table(spark: SparkSession, model_path: str, name: str) -> DataFrame:
    """Read a table written by `save_trained`, such as `nodes` or `features`."""
    return read_table_as_stored(spark, _resolve_trained_folder(spark, model_path), name)


def load_trained(spark: SparkSession, model_path: str) -> TrainedModel:
    """Load a model written by `save_trained`."""
    folder = _resolve_trained_folder(spark, model_path)
    metadata = read_metadata(spark, f"{folder}/model.json")
    params, encoder_params = (
        {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in metadata[section].items()
        }
        for section in ("model", "encoder")
    )
    features = sorted(read_table_as_stored(spark, folder, "features").collect())
    preprocessor = FeaturePreprocessor(
        {row.feature: row.fill_value for row in features if row.fill_value is not None},
        CategoryEncoder(
            **encoder_params, rates=read_table_as_stored(spark, folder, "rates")
        ),
        Scaler(
            {row.feature: row.mean for row in features},
            {row.feature: row.deviation for row in features},
        ),
    )
    read_trees = _load_forest if metadata["family"] == "forest" else _load_trees
    trees = read_trees(
        read_table_as_stored(spark, folder, "nodes"), preprocessor.feature_names
    )
    return TrainedModel(
        RiskModel(preprocessor.feature_names, **params, trees=trees),
        preprocessor,
        metadata["family"],
    )


def _model_not_found_error(name: str, data_dir: str) -> ModelNotFoundError:
    return ModelNotFoundError(
        f"No model named {name!r} is saved in {data_dir}; train or export one first"
    )


def _resolve_trained_folder(spark: SparkSession, model_path: str) -> str:
    if (folder := find_version(spark, model_path)) is None:
        raise ModelNotFoundError(f"No trained model is saved at {model_path}")
    return folder


def _load_forest(
    stored: DataFrame, names: tuple[str, ...]
) -> tuple[Tree, ...] | StoredTrees:
    tree_sizes = sorted(stored.groupBy("tree").count().collect())
    spans = []
    start = 0
    batch_nodes = 0
    for tree_id, num_nodes in tree_sizes:
        if (
            batch_nodes := batch_nodes + num_nodes
        ) >= risk_model.BATCH_NODES or tree_id == len(tree_sizes) - 1:
            spans.append(range(start, tree_id + 1))
            start, batch_nodes = tree_id + 1, 0

    def load_batch(span: range) -> tuple[Tree, ...]:
        return _load_trees(stored.filter(col("tree").between(span[0], span[-1])), names)

    return (
        StoredTrees(tuple(spans), load_batch, stored)
        if len(spans) > 1
        else _load_trees(stored, names)
    )


def _load_trees(stored: DataFrame, names: tuple[str, ...]) -> tuple[Tree, ...]:
    indexed_df = stored.withColumn(
        "feature", (array_position(lit(list(names)), col("feature")) - 1).cast("int")
    )
    nodes = (
        indexed_df.fillna(LEAF, ["feature", "left_node", "right_node"])
        .fillna(0)
        .toArrow()
    )
    order = pc.sort_indices(
        nodes, [("tree", "ascending"), ("node", "ascending")]
    ).to_numpy()
    _, node_ids, *fields = (column.to_numpy()[order] for column in nodes.columns)
    return tuple(
        map(
            Tree,
            *(np.split(field, np.flatnonzero(node_ids == 0))[1:] for field in fields),
        )
    )


def _model_from_row(row: pa.Table) -> RiskModel:
    fields = row.to_pylist()[0]
    nodes_by_tree = defaultdict(dict)
    names = tuple(fields["feature_names"])
    for tree_id, node_id, feature, *rest in map(dict.values, fields["nodes"]):
        nodes_by_tree[tree_id][node_id] = Node(
            LEAF if feature is None else names.index(feature), *rest
        )
    trees = tuple(
        Tree.from_nodes(nodes_by_tree[tree_id]) for tree_id in sorted(nodes_by_tree)
    )
    return RiskModel(
        names,
        fields["intercept"],
        tuple(fields["coefficients"]),
        trees,
        fields["link"] or "logit",
    )
