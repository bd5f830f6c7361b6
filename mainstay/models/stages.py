"""Evaluate a saved forest's loss at each boosting stage, including on data not seen in training.

The learning curve covers data only through the validation years. Staged losses also show whether later trees help on
the test years or on another network. All stages are computed in one pass, with each task returning one partial sum per
tree and split.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mainstay.functions.sql import identifier, literal_list
from mainstay.models.trees import Forest, Tree, encode_batch, tree_values
from mainstay.operators.frames import aggregate, derive
from mainstay.schemas import SPLITS


def _order_base_tree_first(trees: list[Tree]) -> list[Tree]:
    """Move the first single-leaf tree, which holds the base margin, to the front. A bundle may list it anywhere."""
    base_index = next((i for i, tree in enumerate(trees) if len(tree) == 1), 0)
    return [
        *trees[base_index : base_index + 1],
        *trees[:base_index],
        *trees[base_index + 1 :],
    ]


def losses_by_tree(survival_df: DataFrame, forest: Forest) -> DataFrame:
    """Return the `mean_loss` of the first `tree_count` trees for each split, counting the base tree as the first.

    `is_best` flags the earliest stage with the lowest loss in each split. Rows outside the train, validation and test
    splits are ignored.
    """
    features = forest.used_features
    inputs = forest.used_inputs
    trees = _order_base_tree_first(forest.trees)
    loss = forest.loss

    def sum_partition_losses(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(trees), len(SPLITS)))
        counts = np.zeros(len(SPLITS), np.int64)
        for batch in batches:
            split, log_days, observed = (
                col.to_numpy(zero_copy_only=False)
                for col in batch.columns[len(inputs) :]
            )
            encoded = encode_batch(features, dict(zip(inputs, batch.columns)))
            margin = np.zeros(len(batch))
            counts += np.bincount(split, minlength=len(SPLITS))
            for stage_sums, tree in zip(sums, trees):
                margin += tree_values(tree, encoded)
                stage_sums += np.bincount(
                    split, loss(log_days, observed, margin)[0], len(SPLITS)
                )
        stage, split = np.nonzero(np.broadcast_to(counts, sums.shape))
        keys = {
            "split": pa.array(SPLITS).take(split),
            "tree_count": stage.astype(np.int32) + 1,
        }
        yield pa.record_batch(keys | {"n": counts[split], "total": sums[stage, split]})

    label_exprs = (
        f"array_position(array({literal_list(SPLITS)}), split) - 1",
        "ln(duration_days)",
        "event_observed",
    )
    select_exprs = (
        f"{expr} AS _{i}"
        for i, expr in enumerate([*map(identifier, inputs), *label_exprs])
    )
    input_df = survival_df.filter(f"split IN ({literal_list(SPLITS)})").selectExpr(
        *select_exprs
    )
    partials_df = input_df.mapInArrow(
        sum_partition_losses, "split string, tree_count int, n long, total double"
    )
    stages_df = aggregate(
        partials_df,
        ["split", "tree_count"],
        row_count="sum(n)",
        mean_loss="sum(total) / sum(n)",
    )
    return derive(
        stages_df,
        is_best="row_number() OVER (PARTITION BY split ORDER BY mean_loss, tree_count) = 1",
    )
