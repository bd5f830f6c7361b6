"""Synthetic corpora and pure-Python reference implementations of the operators."""

import math
import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainstay.llm.factorization import FactorizationMachine
from mainstay.operators.frames import literal_table

# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row size copies draw origin node block text_hash id_hash is_head cuts clean spans score shard place bytes "
    "start length segment borrowed scope usable least toxic number share component_id rank a.b"
).split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def prose(seed: object, count: int) -> str:
    return " ".join(
        word + "." * (index % 11 == 10) for index, word in enumerate(words(seed, count))
    )


def replace_random_words(
    original: Sequence[str], seed: object, num_edits: int
) -> list[str]:
    """Return a copy of the words with `num_edits` randomly chosen positions replaced."""
    edits = dict(
        zip(
            random.Random(str(seed)).sample(range(len(original)), num_edits),
            words(seed, num_edits),
        )
    )
    return [edits.get(index, word) for index, word in enumerate(original)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        )
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose conflicting names must not affect any operator."""
    return with_conflicting_columns(literal_table(spark, rows, schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted so the order is independent of the query plan."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def split(text: str | None) -> list[str]:
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ]


def shingles(tokens: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    ]


def components(count: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each of `count` nodes with the smallest node ID in its connected component."""
    labels = list(range(count))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def jaccard_groups(
    texts: Sequence[str | None], width: int, threshold_percent: int
) -> list[tuple[int, int]]:
    """Compare all pairs and return each text's shingle set size and the index of the first text in its component."""
    sets = [set(shingles(split(text), width)) for text in texts]

    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_percent * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= threshold_percent * (
            len(left) + len(right) - intersection_size
        )

    edges = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if is_similar(sets[i], sets[j])
    ]
    return list(zip(map(len, sets), components(len(sets), edges)))


def reference_pairwise_probability(
    model: FactorizationMachine, features: dict[int, float]
) -> float:
    """Compute the model's probability for one sparse feature row by explicitly summing all pairwise interactions."""
    linear = sum(model.weights[index] * value for index, value in features.items())
    pairwise = sum(
        model.factors[i] @ model.factors[j] * features[i] * features[j]
        for i, j in combinations(features, 2)
    )
    return 1 / (1 + math.exp(-model.bias - linear - pairwise))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
