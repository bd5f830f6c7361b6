"""Logistic regression baseline. A fitted model is a list of encoded features with coefficients in `logit_weight`."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.functions.probability import sigmoid
from mainstay.functions.sql import identifier, literal, total
from mainstay.models.design import BlockHessian, DesignLayout, LossSums
from mainstay.models.encoding import (
    INTERCEPT,
    Feature,
    group_by_input,
    fit_encoding,
    non_constant_features,
)
from mainstay.models.fitting import Blocks, minimize
from mainstay.operators.frames import derive, literal_table
from mainstay.schemas import MODEL_INPUTS, TARGET

# Inputs with more categories are scored with a lookup join, as an inline expression would exceed codegen limits.
MAX_INLINE_CATEGORIES = 100


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters.

    The objective is the summed log loss plus an L2 penalty of sum(w^2) / (2c). The intercept is not regularized.
    With `balanced`, both classes have the same total weight.
    """

    c: float = 1.0
    balanced: bool = False

    def __post_init__(self):
        if self.c <= 0:
            raise InputError(f"c must be positive, not {self.c}")


def fit_logistic(
    rows: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    settings: LogisticSettings = LogisticSettings(),
) -> list[Feature]:
    """Fit the feature encoding and coefficients. `rows` should be materialized or cached.

    A few pipes with thousands of breaks make the problem so ill-conditioned that MLlib's L-BFGS needs
    hundreds of passes over the data. Newton's method needs about ten.
    """
    rows = rows.selectExpr(*map(identifier, inputs), TARGET)
    row_count, positive_count = rows.selectExpr(
        "count(*)", f"count_if({TARGET} = 1)"
    ).first()
    if not 0 < positive_count < row_count:
        raise InputError("a logistic model needs rows of both classes")
    encoding = fit_encoding(rows, inputs)
    design = DesignLayout(encoding)
    class_counts = np.array([row_count - positive_count, positive_count])
    class_weights = row_count / (2 * class_counts) if settings.balanced else np.ones(2)
    n_core = design.core_size
    n_tail = design.tail_size
    penalty = np.append(0, np.full(n_core + n_tail - 1, 1 / settings.c))

    def evaluate(
        blocks: Blocks, coefs: np.ndarray
    ) -> tuple[float, np.ndarray, BlockHessian]:
        loss_sums = LossSums(coefs, n_core, class_weights)
        parts = np.split(
            blocks.total(loss_sums, n_core * (n_core + n_tail)),
            np.cumsum([2, n_core + n_tail, n_core * n_core, n_tail]),
        )
        (loss, overlaps), gradient, core_block, tail_diagonal, cross_block = parts
        hessian = BlockHessian(
            core_block.reshape(n_core, n_core) + np.diag(penalty[:n_core]),
            cross_block.reshape(n_core, n_tail),
            tail_diagonal + penalty[n_core:],
            (
                (
                    lambda direction: blocks.total(
                        partial(loss_sums.excess, direction), n_tail
                    )
                )
                if overlaps
                else None
            ),
        )
        return loss + penalty @ coefs**2 / 2, gradient + penalty * coefs, hessian

    initial_coefs = np.append(
        np.diff(np.log(class_weights * class_counts)), np.zeros(n_core + n_tail - 1)
    )
    with Blocks(rows, row_count, design.arrays) as blocks:
        weights = dict(
            zip(
                design.features,
                minimize(
                    partial(evaluate, blocks), initial_coefs, BlockHessian.solve
                ).tolist(),
            )
        )
    return [
        replace(feature, logit_weight=weights[feature])
        for feature in (INTERCEPT, *encoding.features)
    ]


def _with_category_term(
    rows: DataFrame, levels: Sequence[Feature], effect_col: str
) -> tuple[DataFrame, str]:
    """Join one categorical input's effects and return the joined DataFrame with the SQL for its log-odds term.

    The lookup table is bounded by the model size, so it is safe to broadcast.
    """
    effects = [
        (level.category, level.logit_weight * (level.scaled(1.0) - level.scaled(0.0)))
        for level in levels
    ]
    offset = sum(level.logit_weight * level.scaled(0.0) for level in levels)
    null_effect = math.fsum(
        effect
        for level, (category, effect) in zip(levels, effects)
        if category == level.fill_text
    )
    join_key = levels[0].source_feature
    lookup_df = F.broadcast(
        literal_table(
            rows.sparkSession,
            effects,
            f"{identifier(join_key)} string, {effect_col} double",
        )
    )
    term = f"({literal(offset)} + IF({join_key} IS NULL, {literal(null_effect)}, coalesce({effect_col}, 0)))"
    return rows.join(lookup_df, join_key, "left"), term


def with_model_score(rows: DataFrame, model: Sequence[Feature]) -> DataFrame:
    """Add `model_score`, the predicted probability of the positive class."""
    categories = group_by_input(
        feature for feature in model if feature.feature_kind == "category"
    )
    lookup_inputs = {
        name: levels
        for name, levels in categories.items()
        if len(levels) > MAX_INLINE_CATEGORIES
    }
    lookup_features = {level for levels in lookup_inputs.values() for level in levels}
    inline_features = (feature for feature in model if feature not in lookup_features)
    joined_df = rows
    terms = [
        f"{literal(feature.logit_weight)} * {feature.sql}"
        for feature in inline_features
    ]
    for i, levels in enumerate(lookup_inputs.values()):
        joined_df, term = _with_category_term(joined_df, levels, f"_effect_{i}")
        terms.append(term)
    passthrough_cols = map(identifier, rows.drop("model_score").columns)
    return derive(joined_df, model_score=sigmoid(total(terms))).select(
        *passthrough_cols, "model_score"
    )


def coefficient_table(spark: SparkSession, model: Sequence[Feature]) -> DataFrame:
    """Return coefficients and odds ratios on the encoded scale, ranked by absolute coefficient.

    The intercept's rank is null.
    """
    ranked = sorted(
        non_constant_features(model),
        key=lambda feature: (-abs(feature.logit_weight), feature.feature_name),
    )
    ranks = {feature: rank for rank, feature in enumerate(ranked, 1)}
    rows = [
        (
            term.feature_name,
            term.source_feature,
            weight,
            math.exp(weight),
            abs(weight),
            ranks.get(term),
        )
        for term, weight in ((feature, feature.logit_weight) for feature in model)
    ]
    schema = (
        "feature_name string, source_feature string, coefficient double, odds_ratio double, "
        "absolute_coefficient double, coefficient_rank int"
    )
    return literal_table(spark, rows, schema)
