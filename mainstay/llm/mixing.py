"""Mix data sources to target weights by capped water-filling, using only DataFrame operations.

Each source is capped at `max_epochs` passes, and any excess is redistributed to the other sources by weight.
Every document is repeated once per full epoch of its source, and a seeded hash (`draw`) samples the documents for
the fractional epoch. The sampling plan has one row per source, so documents are replicated within their partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.functions.sql import literal, explode_records
from mainstay.operators.frames import aggregate, derive
from mainstay.operators.joins import lookup_join
from mainstay.operators.ordering import with_rank, with_running_sums
from mainstay.sources.storage import scratch_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Aggregate each source into 2**12 buckets by `draw`, so that no task has to sort an entire source.
_DRAW_BUCKET_EXPR = "shiftright(draw, 52)"


@dataclass(frozen=True)
class Mixture:
    """Source mixing settings. `budget` is the output size as a multiple of the corpus word count.

    `weights` maps sources to weights, and unlisted sources are excluded. If it is a sequence, its weights are
    assigned round-robin to the sources in code point order, with the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 42

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < float("inf")
            for value in (*weights, self.budget, self.max_epochs)
        ):
            raise InputError(
                "a mixture needs weights, and its numbers must be finite and not negative"
            )


def _key_columns(mixture: Mixture) -> list[Column]:
    """Return the source join key and the sampling hash. Wrapping the source in a struct makes the join null-safe."""
    return [
        F.struct("source").alias("origin"),
        F.xxhash64(F.lit(mixture.seed), "doc_id", "text").alias("draw"),
    ]


def _compute_document_sizes(docs: DataFrame, mixture: Mixture) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return scratch_table(
        docs.select("doc_id", *_key_columns(mixture), word_count.alias("size")),
        "document-sizes",
    )


def _with_source_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        records = (
            {
                "origin": f"struct(string({literal(source)}) AS source)",
                "weight": literal(float(weight)),
            }
            for source, weight in weights.items()
        )
        weight_lookup = sources.sparkSession.range(1).selectExpr(
            explode_records(records)
        )
        return sources.join(F.broadcast(weight_lookup), "origin", "left").fillna(
            0.0, ["weight"]
        )
    ranked = with_rank(sources, [F.col("origin.source").asc_nulls_last()])
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target word count as min(cap, weight * water level).

    Sources reach their caps in ascending order of cap / weight. Each source yields a candidate level by capping
    the preceding sources and redistributing the remaining budget. Iterative redistribution converges to the highest
    of these levels.
    """
    capped = derive(
        sources, cap=f"IF(weight > 0, source_size * {float(mixture.max_epochs)}D, 0)"
    )
    sort_keys = [F.try_divide("cap", "weight").asc_nulls_first(), "origin"]
    running_sums = with_running_sums(
        capped, sort_keys, [], ["cap", "weight", "source_size"]
    )
    remaining_budget = (
        f"total_source_size * {float(mixture.budget)}D - (running_cap - cap)"
    )
    remaining_weight = "total_weight - running_weight + weight"
    water_level = running_sums.selectExpr(
        f"coalesce(max(try_divide({remaining_budget}, {remaining_weight})), 0)"
    ).first()[0]
    return running_sums.select(
        "origin",
        "source_size",
        F.least("cap", F.col("weight") * water_level).alias("target"),
    )


def _build_sampling_plan(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's `target`, full `epochs` and `last_draw`, the inclusive cutoff for the fractional epoch."""
    buckets = scratch_table(
        aggregate(
            doc_sizes, ["origin", f"{_DRAW_BUCKET_EXPR} AS range"], words="sum(size)"
        ),
        "draw-ranges",
    )
    sources = _with_source_weights(
        aggregate(buckets, ["origin"], source_size="sum(words)"), mixture.weights
    )
    targets = derive(
        _compute_source_targets(sources, mixture),
        epochs="coalesce(floor(try_divide(target, source_size)), 0)",
    )
    targets = scratch_table(targets, "source-targets")

    # The cutoff falls in one bucket. Within it, include a document if that brings the total closer to the target.
    remaining_words = "target - epochs * source_size - (sum(words) OVER (PARTITION BY origin ORDER BY range) - words)"
    cutoff_buckets = derive(
        buckets.join(targets, "origin"), wanted=remaining_words
    ).filter("wanted > 0 AND wanted <= words")
    boundary_docs = lookup_join(
        derive(doc_sizes, range=_DRAW_BUCKET_EXPR),
        cutoff_buckets,
        ["origin", "range"],
        "inner",
        "draw",
    )
    words_by_draw = aggregate(
        boundary_docs, ["origin", "wanted", "draw"], words="sum(size)"
    )
    flagged = derive(
        words_by_draw,
        taken="sum(words) OVER (PARTITION BY origin ORDER BY draw) - words / 2 <= wanted",
    )
    cutoff_expr = "coalesce(max(IF(taken, draw, NULL)), try_subtract(min(draw), 1))"
    cutoffs = aggregate(flagged, ["origin"], last_draw=cutoff_expr)
    return scratch_table(targets.join(cutoffs, "origin", "left"), "mixing-plan")


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    with_plan = lookup_join(df, plan, ["origin"], "inner", "draw")
    return derive(with_plan, copies="CAST(epochs + IF(draw <= last_draw, 1, 0) AS INT)")


def mixing_report(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Report each row's word count (`size`), its source's size and `target`, its `copies` and total words `taken`.

    Documents are never split, so a source deviates from its target by at most half a document. Rows with the same
    id and text share a sampling hash and count as one document in that bound. Null texts have size 0, a null source
    is treated as its own source, and null ids are kept. If the caps sum to less than the budget, every source is at
    its cap. Long texts are not truncated. Other columns are ignored, and empty input produces empty output.
    """
    doc_sizes = _compute_document_sizes(docs, mixture)
    return _with_copy_counts(
        doc_sizes, _build_sampling_plan(doc_sizes, mixture)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "origin.source",
    )


def mix_documents(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Replicate each row by its `copies` count from `mixing_report`, preserving all input columns."""
    plan = _build_sampling_plan(_compute_document_sizes(docs, mixture), mixture)
    rows = _with_copy_counts(
        docs.select(F.struct("*").alias("row"), *_key_columns(mixture)), plan
    )
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )
