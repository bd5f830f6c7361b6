"""Model persistence. A bundle is a directory of small tables: the feature encoding, trees, loss and calibrators."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from mainstay.errors import InputError
from mainstay.models.calibration import Calibrator, with_calibrated_risks
from mainstay.models.encoding import MAX_MODEL_ROWS, Feature
from mainstay.models.losses import SurvivalLoss
from mainstay.models.trees import Forest, Node, Tree, gain_importance, with_raw_risks
from mainstay.operators.frames import collect_bounded, run_concurrently, literal_table
from mainstay.schemas import TABLE_SCHEMAS
from mainstay.sources.storage import exists
from mainstay.sources.tables import read_table, table_path, write_parquet


@dataclass(frozen=True)
class SurvivalModel:
    forest: Forest
    calibrators: dict[int, Calibrator]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the margin, the median time to a break, and the raw and calibrated risk for each horizon."""
        return with_calibrated_risks(with_raw_risks(df, self.forest), self.calibrators)


def _load_table(spark: SparkSession, bundle_dir: str, name: str) -> list[dict]:
    return collect_bounded(read_table(spark, bundle_dir, name), name, MAX_MODEL_ROWS)


def _save_table(
    spark: SparkSession, bundle_dir: str, name: str, rows: list[tuple]
) -> None:
    write_parquet(
        literal_table(spark, rows, TABLE_SCHEMAS[name]).coalesce(1),
        table_path(bundle_dir, name),
    )


def load_features(spark: SparkSession, bundle_dir: str) -> list[Feature]:
    """Load the feature encoding and its logistic weights, sorted so that scores do not depend on file row order."""
    features = (
        Feature(**row) for row in _load_table(spark, bundle_dir, "model_features")
    )
    return sorted(features, key=lambda feature: feature.feature_name)


def _load_trees(spark: SparkSession, bundle_dir: str) -> list[Tree]:
    trees = {}
    for row in sorted(
        _load_table(spark, bundle_dir, "model_trees"),
        key=lambda row: (row["tree_id"], row["node_path"]),
    ):
        tree = trees.setdefault(row.pop("tree_id"), {})
        path = row.pop("node_path")
        tree[path] = Node(**row)
    return list(trees.values())


def _load_loss(spark: SparkSession, bundle_dir: str) -> SurvivalLoss:
    """Load the survival loss. Bundles without a loss table were fitted with the standard normal loss."""
    if not exists(spark, table_path(bundle_dir, "model_loss")):
        return SurvivalLoss()
    if len(rows := _load_table(spark, bundle_dir, "model_loss")) != 1:
        raise InputError(f"the bundle in {bundle_dir} must name exactly one loss")
    return SurvivalLoss(**rows[0])


def load_forest(spark: SparkSession, bundle_dir: str) -> Forest:
    features, trees = run_concurrently(
        spark,
        lambda: load_features(spark, bundle_dir),
        lambda: _load_trees(spark, bundle_dir),
    )
    split_features = {
        node.feature_name
        for tree in trees
        for node in tree.values()
        if not node.is_leaf
    }
    if unknown_features := sorted(
        split_features - {feature.feature_name for feature in features}
    ):
        raise InputError(
            f"the trees in {bundle_dir} split on features that its encoding lacks: {unknown_features}"
        )
    return Forest(features, trees, _load_loss(spark, bundle_dir))


def load_model(spark: SparkSession, bundle_dir: str) -> SurvivalModel:
    forest, rows = run_concurrently(
        spark,
        lambda: load_forest(spark, bundle_dir),
        lambda: _load_table(spark, bundle_dir, "model_calibrators"),
    )
    return SurvivalModel(
        forest,
        {
            row["horizon_months"]: Calibrator(row["slope"], row["intercept"])
            for row in rows
        },
    )


def load_gain_importance(spark: SparkSession, bundle_dir: str) -> DataFrame:
    """Return the gain importance of each model input in a saved forest."""
    return gain_importance(
        read_table(spark, bundle_dir, "model_features"),
        read_table(spark, bundle_dir, "model_trees"),
    )


def save_features(
    spark: SparkSession, bundle_dir: str, features: Sequence[Feature]
) -> None:
    _save_table(
        spark, bundle_dir, "model_features", [astuple(feature) for feature in features]
    )


def save_forest(spark: SparkSession, bundle_dir: str, forest: Forest) -> None:
    nodes = [
        (index, path, *astuple(node))
        for index, tree in enumerate(forest.trees)
        for path, node in tree.items()
    ]
    run_concurrently(
        spark,
        lambda: save_features(spark, bundle_dir, forest.features),
        lambda: _save_table(spark, bundle_dir, "model_trees", nodes),
        lambda: _save_table(spark, bundle_dir, "model_loss", [astuple(forest.loss)]),
    )


def save_model(spark: SparkSession, bundle_dir: str, model: SurvivalModel) -> None:
    save_forest(spark, bundle_dir, model.forest)
    rows = [
        (months, calibrator.slope, calibrator.intercept)
        for months, calibrator in model.calibrators.items()
    ]
    _save_table(spark, bundle_dir, "model_calibrators", rows)
