"""Test forest scoring against a row-by-row traversal of synthetic trees."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from mainstay.models import trees
from mainstay.models.encoding import Feature
from mainstay.models.trees import Node, Tree

THRESHOLDS = (0.2, 0.4, 0.6, 0.8)
FEATURES = [Feature(name, name, "number") for name in "abcdefghijkl"]


def make_full_tree(rng: np.random.Generator, depth: int) -> Tree:
    *split_levels, leaf_paths = (
        [*map("".join, product("LR", repeat=level))] for level in range(depth + 1)
    )
    names = [feature.feature_name for feature in FEATURES]
    splits = {
        path: Node(False, rng.choice(names), rng.choice(THRESHOLDS))
        for level in split_levels
        for path in level
    }
    return splits | {path: Node(True, leaf_value=rng.normal()) for path in leaf_paths}


def traverse_tree(tree: Tree, row: dict[str, float]) -> float:
    path = ""
    while not (node := tree[path]).is_leaf:
        path += "L" if row[node.feature_name] < node.threshold else "R"
    return node.leaf_value


@pytest.mark.parametrize("depths", [[4] * 100, [0, 1, 8, 9]])
def test_split_shared_across_trees_is_evaluated_once_per_batch(depths, monkeypatch):
    rng = np.random.default_rng(3)
    compared_thresholds = []
    original_encode = trees.encode_batch
    forest = [make_full_tree(rng, depth) for depth in depths]
    inputs = {
        feature.feature_name: pa.array(rng.integers(0, 11, 200) / 10)
        for feature in FEATURES
    }

    class ComparisonSpy(np.ndarray):
        def __lt__(self, threshold):
            compared_thresholds.append(threshold)
            return np.asarray(self) < threshold

    def encode_with_spy(*args):
        return {
            name: values.view(ComparisonSpy)
            for name, values in original_encode(*args).items()
        }

    monkeypatch.setattr(trees, "encode_batch", encode_with_spy)
    expected = [
        np.cumsum([traverse_tree(tree, row) for tree in forest])[-1]
        for row in pa.table(inputs).to_pylist()
    ]
    assert trees._predict_margins(forest, FEATURES, inputs).tolist() == expected
    assert len(compared_thresholds) == len(FEATURES) * len(THRESHOLDS)
