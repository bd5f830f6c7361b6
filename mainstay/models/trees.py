"""Survival tree scoring. Leaf values sum to the margin, which is the predicted log(days to break)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.functions.durations import DAYS_PER_MONTH
from mainstay.functions.probability import clip
from mainstay.functions.sql import identifier, literal
from mainstay.models.encoding import Feature
from mainstay.models.losses import SurvivalLoss
from mainstay.operators.frames import aggregate
from mainstay.schemas import HORIZON_MONTHS

MAX_LOG_DAYS = 20.0
# Maximum number of split masks cached while scoring a batch. Each mask uses one byte per row.
MAX_CACHED_SPLITS = 2_048


@dataclass(frozen=True)
class Node:
    """A leaf, or a split that routes a row left if its feature value is below the threshold."""

    is_leaf: bool
    feature_name: str = ""
    threshold: float = 0.0
    leaf_value: float = 0.0
    cover: float = 0.0
    gain: float = 0.0


# Nodes keyed by path: the root is '', and each child appends L or R to its parent's path.
Tree = dict[str, Node]


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with its encoded features and training loss function."""

    features: list[Feature]
    trees: list[Tree]
    loss: SurvivalLoss = SurvivalLoss()

    @property
    def used_features(self) -> list[Feature]:
        names = {
            node.feature_name
            for tree in self.trees
            for node in tree.values()
            if not node.is_leaf
        }
        return [feature for feature in self.features if feature.feature_name in names]

    @property
    def used_inputs(self) -> list[str]:
        """The input columns needed for scoring. With no splits, `asset_id` is used to determine the batch size."""
        return sorted({feature.source_feature for feature in self.used_features}) or [
            "asset_id"
        ]

    def followed_by(self, other: "Forest") -> "Forest":
        """Return a combined forest that sums both margins and uses the loss of `other`.

        Each tree keeps the encoding it was trained with. Features with identical definitions are deduplicated, and
        name collisions are resolved with a numeric suffix, as in `age_years#2`.
        """

        def dedup_key(feature: Feature) -> Feature:
            return replace(feature, feature_name="", logit_weight=0.0)

        names_by_key = {
            dedup_key(feature): feature.feature_name for feature in self.features
        }
        features = {feature.feature_name: feature for feature in self.features}
        name_mapping = {"": ""}
        for feature in other.used_features:
            if (name := names_by_key.get(dedup_key(feature))) is None:
                candidates = (
                    feature.feature_name + (f"#{suffix}" if suffix > 1 else "")
                    for suffix in count(1)
                )
                name = next(
                    candidate for candidate in candidates if candidate not in features
                )
                features[name] = replace(dedup_key(feature), feature_name=name)
            name_mapping[feature.feature_name] = name
        renamed_trees = [
            {
                path: replace(node, feature_name=name_mapping[node.feature_name])
                for path, node in tree.items()
            }
            for tree in other.trees
        ]
        return Forest(list(features.values()), self.trees + renamed_trees, other.loss)


def leaf_paths(tree: Tree) -> list[str]:
    return [path for path, node in tree.items() if node.is_leaf]


def route_rows(
    terminal_paths: Sequence[str],
    goes_left: Callable[[str], np.ndarray],
    path: str = "",
) -> np.ndarray:
    """Return the index in `terminal_paths` of the node each row reaches. The paths must cover every branch."""
    if path in terminal_paths:
        return np.min_scalar_type(len(terminal_paths)).type(terminal_paths.index(path))
    left = route_rows(terminal_paths, goes_left, path + "L")
    right = route_rows(terminal_paths, goes_left, path + "R")
    return right ^ (goes_left(path).view(np.uint8) * (left ^ right))


def encode_batch(
    features: Sequence[Feature], inputs: dict[str, pa.Array]
) -> dict[str, np.ndarray]:
    return {
        feature.feature_name: feature.encode(inputs[feature.source_feature])
        for feature in features
    }


def _leaf_values(
    tree: Tree, is_below: Callable[[str, float], np.ndarray]
) -> np.ndarray:
    leaves = leaf_paths(tree)
    leaf_indices = route_rows(
        leaves, lambda path: is_below(tree[path].feature_name, tree[path].threshold)
    )
    return np.array([tree[path].leaf_value for path in leaves]).take(leaf_indices)


def tree_values(tree: Tree, values: dict[str, np.ndarray]) -> np.ndarray:
    return _leaf_values(tree, lambda name, threshold: values[name] < threshold)


def _predict_margins(
    trees: Sequence[Tree], features: Sequence[Feature], inputs: dict[str, pa.Array]
) -> np.ndarray:
    """Predict the margin for each row in a batch.

    Split masks are cached because boosted trees split on a few bin edges, so large forests repeat many comparisons.
    """
    values = encode_batch(features, inputs)
    batch_size = len(next(iter(inputs.values())))
    is_below = lru_cache(MAX_CACHED_SPLITS)(
        lambda name, threshold: values[name] < threshold
    )
    return sum((_leaf_values(tree, is_below) for tree in trees), np.zeros(batch_size))


def margin_column(forest: Forest) -> Column:
    """Return a column with each row's margin: the sum of its leaf values across all trees."""
    features = forest.used_features
    inputs = forest.used_inputs
    trees = forest.trees

    @F.arrow_udf("double")
    def margin(*columns: pa.Array) -> pa.Array:
        return pa.array(_predict_margins(trees, features, dict(zip(inputs, columns))))

    return margin(*map(identifier, inputs))


def with_raw_risks(
    rows: DataFrame,
    forest: Forest,
    horizon_months: Sequence[int] = HORIZON_MONTHS,
    scale: float | None = None,
) -> DataFrame:
    """Add the margin, median time to break and uncalibrated risk per horizon, using the forest's loss.

    `scale` overrides the fitted scale for what-if analysis. Horizons are measured in calendar days from `as_of_date`,
    which accounts for leap years. Scoring uses an Arrow UDF because a SQL expression would exceed codegen limits.
    """
    loss = forest.loss if scale is None else replace(forest.loss, scale=scale)
    if min(horizon_months, default=0) < 1 or len(set(horizon_months)) < len(
        horizon_months
    ):
        raise InputError(
            f"horizons must be positive and distinct: {list(horizon_months)}"
        )
    features = forest.used_features
    inputs = forest.used_inputs
    trees = forest.trees
    risk_cols = [f"raw_risk_{months}m" for months in horizon_months]

    @F.arrow_udf(", ".join(f"{name} double" for name in ("margin", *risk_cols)))
    def predict(*columns: pa.Array) -> pa.Array:
        margin = _predict_margins(trees, features, dict(zip(inputs, columns)))
        risks = [
            loss.risk(np.log(days.to_numpy()), margin)
            for days in columns[len(inputs) :]
        ]
        return pa.StructArray.from_arrays([margin, *risks], ["margin", *risk_cols])

    horizon_days = (
        F.expr(f"datediff(add_months(date(as_of_date), {n}), date(as_of_date))")
        for n in horizon_months
    )
    median_days = f"exp({clip(f'_predicted.margin + {literal(loss.median_error)}', -MAX_LOG_DAYS, MAX_LOG_DAYS)})"
    return rows.withColumn(
        "_predicted", predict(*map(identifier, inputs), *horizon_days)
    ).selectExpr(
        *map(identifier, rows.columns),
        "_predicted.margin",
        f"{median_days} AS predicted_median_days",
        f"{median_days} / {literal(DAYS_PER_MONTH)} AS predicted_median_months",
        *(f"_predicted.{name}" for name in risk_cols),
    )


def with_row_losses(scored_df: DataFrame, loss: SurvivalLoss) -> DataFrame:
    """Add a `loss` column with each row's survival loss at its predicted `margin`."""

    @F.arrow_udf("double")
    def compute_losses(*columns: pa.Array) -> pa.Array:
        return pa.array(
            loss(*(column.to_numpy(zero_copy_only=False) for column in columns))[0]
        )

    return scored_df.withColumn(
        "loss", compute_losses(F.ln("duration_days"), "event_observed", "margin")
    )


def gain_importance(features: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rank model inputs by importance, defined as the sum of their encoded features' mean split gains."""
    splits_df = aggregate(
        nodes.filter("NOT is_leaf"),
        ["feature_name"],
        mean_gain="avg(gain)",
        splits="count(*)",
    )
    importance_df = aggregate(
        features.filter("feature_kind <> 'constant'").join(
            splits_df, "feature_name", "left"
        ),
        ["source_feature"],
        gain="sum(coalesce(mean_gain, 0))",
        split_count="sum(coalesce(splits, 0))",
    )
    sort_expr = (
        "sort_array(collect_list(struct(-gain, source_feature, gain, split_count)))"
    )
    ranked_df = importance_df.selectExpr(f"posexplode({sort_expr})")
    return ranked_df.selectExpr(
        "col.source_feature", "col.gain", "col.split_count", "pos + 1 AS gain_rank"
    )
