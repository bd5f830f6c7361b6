"""Exact, size-aware Jaccard similarity self-join on word shingles.

Applies the size-aware join of Deng, Tao and Li (2018) with prefix filtering:

1. Sort shingles by ascending document frequency. Two similar sets must then share one shingle in their prefixes,
   and two if the prefixes are extended by one. Identical sets are grouped into an equivalence class.
2. Index light (small) sets by the two-element subsets of their prefix, and add heavy (large) sets to the inverted
   list of each prefix shingle. The size boundary between the two minimises the estimated cost.
3. Verify the sets in each bucket (a subset or an inverted list) against its most central member, which connects a
   cluster of near-duplicates in linear time. Sets outside the bucket's largest component then scan the whole bucket
   in slices, pruned by exact overlap bounds, so no link that could change a component is missed.

`jaccard_join` returns every link, so it scans the bucket for all members. Shingles are compared as 64-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mainstay.errors import InputError
from mainstay.llm.arrays import lengths_to_offsets, run_offsets
from mainstay.llm.blocks import BLOCK_BYTES, TextBlocks
from mainstay.llm.components import (
    connected_components,
    relabel,
    with_component_minimum,
)
from mainstay.llm.words import split_words
from mainstay.operators.frames import aggregate, collect_bounded, derive
from mainstay.operators.joins import lookup_join, salted_join
from mainstay.sources.storage import scratch_table

# Approximate cost of scanning one inverted list entry, relative to shuffling one entry.
_SCAN_COST = 0.01
# The subset count is quadratic in the prefix length, so sets with longer prefixes are always heavy.
_MAX_LIGHT_PREFIX_LENGTH = 8
_MAX_LIGHT_SET_SIZE = 1_000
_SKETCH_WORDS = 16
# Sort key that orders documents by id, nulls last.
_DOC_KEY_EXPR = (
    "named_struct('unnamed', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', text_hash)"
)
_SET_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "copies": pa.int64(),
        "size": pa.int64(),
        "private": pa.int64(),
        "fingerprint": pa.string(),
        "list_entries": pa.float64(),
        "prefix": pa.list_(pa.int64()),
        "sketch": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class JoinSettings:
    """Jaccard join settings. Sets are linked when their similarity is at least `threshold`.

    `largest_light_set`, `slice_entries` and `block_bytes` only affect performance, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    largest_light_set: int | None = None
    slice_entries: int = 1_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.slice_entries, self.block_bytes) < 1
        ):
            raise InputError(
                "the threshold must lie in (0, 1], and sizes must be positive"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached(self, part: str, total: str) -> str:
        """Return a SQL predicate for `part / total >= threshold`, using integer arithmetic."""
        return f"{self.ratio.denominator}L * ({part}) >= {self.ratio.numerator}L * ({total})"

    def slack(self, total_size: str, difference_size: str) -> str:
        """Return an integer SQL expression that is negative if two sets cannot reach the threshold.

        The arguments are the sum of the set sizes and the size of their symmetric difference.
        """
        denominator = self.ratio.denominator
        numerator = self.ratio.numerator
        return f"({denominator - numerator}L * ({total_size}) - {denominator + numerator}L * ({difference_size}))"


def _distinct_shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = split_words(block["text"]).shingles(width)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    run_starts = run_offsets(
        shingles, np.repeat(np.arange(len(block), dtype=np.int32), np.diff(offsets))
    )[:-1]
    return shingles[run_starts], np.searchsorted(run_starts, offsets)


def _count_in_block(width: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    shingles, counts = np.unique(
        _distinct_shingles(block, width)[0], return_counts=True
    )
    return shingles, _to_log2_counts(counts)


def _to_log2_counts(counts: np.ndarray) -> np.ndarray:
    """Return ceil(log2(count)) for each count. Level 0 means the shingle occurs in only one document."""
    return np.frexp(counts - 1)[1].astype(np.uint8)


def _count_in_corpus(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    key_indices = np.unique(keys, return_inverse=True)[1]
    return _to_log2_counts(np.bincount(key_indices, np.ldexp(1.0, levels)))[key_indices]


def _build_set_rows(
    settings: JoinSettings, block: pa.Table, levels: np.ndarray
) -> pa.Table:
    """Build one shingle set row per document.

    Private shingles occur in only one document. A set with too many of them to reach the threshold has null
    `list_entries`, `prefix`, `sketch` and `shared`.
    """
    shingles, offsets = _distinct_shingles(block, settings.shingle_words)
    levels = levels[np.unique(shingles, return_inverse=True)[1]]
    private_counts = np.diff(lengths_to_offsets(levels == 0)[offsets]).tolist()
    rows = block.drop_columns("text").to_pylist()
    ratio = settings.ratio
    for row_index, (row, private_count, (start, end)) in enumerate(
        zip(rows, private_counts, pairwise(offsets.tolist()))
    ):
        node = row["block"] << 32 | row_index
        size = end - start
        row |= {
            "node": node,
            "size": size,
            "private": private_count,
            "fingerprint": str(node),
        }
        overlap_slack = size - private_count - math.ceil(ratio * size)
        if size and overlap_slack >= 0:
            frequency_order = (
                start + np.argsort(levels[start:end], kind="stable")[private_count:]
            )
            shared = shingles[frequency_order].view(np.int64)
            parities = (
                np.bincount(shared % (64 * _SKETCH_WORDS), minlength=64 * _SKETCH_WORDS)
                & 1
            )
            row |= {
                "fingerprint": xxhash.xxh3_128_hexdigest(shingles[start:end]),
                "list_entries": np.ldexp(
                    1.0, levels[frequency_order[: overlap_slack + 1]]
                ).sum(),
                "prefix": shared[: overlap_slack + 2],
                "sketch": np.packbits(parities).view(np.int64),
                "shared": shared,
            }
    return pa.Table.from_pylist(rows, _SET_SCHEMA)


def _max_missing_shingles_expr(settings: JoinSettings) -> str:
    """Return SQL for the maximum number of a set's shingles that can be missing from a matching set."""
    return f"(size * {settings.ratio.denominator - settings.ratio.numerator} DIV {settings.ratio.denominator})"


def choose_size_boundary(classes: DataFrame, settings: JoinSettings) -> int:
    """Return the light set size limit that maximises the estimated saving of subset enumeration over list scans."""
    eligible = classes.where(
        f"{_max_missing_shingles_expr(settings)} + 2 <= {_MAX_LIGHT_PREFIX_LENGTH} AND size <= {_MAX_LIGHT_SET_SIZE}"
    )
    heavy_cost = f"size(prefix) - 1 + {_SCAN_COST}D * list_entries"
    light_cost = "size(prefix) * (size(prefix) - 1) / 2"
    by_size = collect_bounded(
        aggregate(eligible, ["size"], saving=f"sum({heavy_cost} - {light_cost})"),
        "the sizes",
    )
    savings = np.zeros(_MAX_LIGHT_SET_SIZE + 1)
    savings[[row["size"] for row in by_size]] = [row["saving"] for row in by_size]
    return int(np.argmax(np.cumsum(savings)))


def _build_bucket_entries(classes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Explode each set into its subset and inverted list entries.

    `passed` counts the set's earlier shingles that are missing from any set whose first shared bucket is this one.
    """
    boundary = (
        choose_size_boundary(classes, settings)
        if settings.largest_light_set is None
        else settings.largest_light_set
    )
    subsets = """flatten(transform(prefix, (second, place) -> transform(slice(prefix, 1, place),
        first -> named_struct('bucket', xxhash64(first, second), 'passed', private + place - 1))))"""
    postings = f"""transform(slice(prefix, 1, CAST({_max_missing_shingles_expr(settings)} - private + 1 AS INT)),
        (shingle, place) -> named_struct('bucket', shingle, 'passed', private + place))"""
    # A light set also needs inverted list entries if it can match a heavy set, or if one shared shingle is enough.
    needs_postings = f"{settings.reached('size', str(boundary + 1))} OR {settings.reached('1', 'size')}"
    entries = f"inline(concat(IF(size <= {boundary}, {subsets}, array()), IF({needs_postings}, {postings}, array())))"
    return classes.selectExpr("node", "size", entries)


def _prune_entries(entries: DataFrame, settings: JoinSettings) -> DataFrame:
    """Keep the entries that could match the highest-slack entry in their bucket.

    Adds `slices`, the bucket's slice count, and `off_centre`, a distance from the bucket centre based on the
    entry's number of rarer shingles and its deviation from the bucket's geometric mean set size.
    """
    slack = settings.slack("size", "passed")
    buckets = aggregate(
        entries,
        ["bucket"],
        members="count(*)",
        best=f"max({slack})",
        usual="exp(avg(ln(size)))",
    )
    buckets = scratch_table(buckets.where("members > 1 AND best >= 0"), "buckets")
    candidates = lookup_join(entries, buckets, ["bucket"], "inner", "node").where(
        f"{slack} + best >= 0"
    )
    pruned_entries = candidates.selectExpr(
        "bucket",
        "node",
        "passed",
        "2 * passed + abs(size - bigint(round(usual))) AS off_centre",
        f"int(ceil(members / {settings.slice_entries})) AS slices",
    )
    return scratch_table(pruned_entries, "bucket-entries")


def _pairs_with_centres(entries: DataFrame) -> DataFrame:
    centres = scratch_table(
        aggregate(entries, ["bucket"], other="min(struct(off_centre, node)).node"),
        "centres",
    )
    paired = lookup_join(entries, centres, ["bucket"], "inner", "node")
    return paired.where("node <> other").select("node", "other").distinct()


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Filter materialised candidate pairs to those that reach the similarity threshold.

    Private shingles cannot be in an intersection, so they are not shuffled.
    """
    candidate_nodes = pairs.selectExpr("explode(array(node, other)) AS node").distinct()
    eligible_sets = sets.where("prefix IS NOT NULL").select("node", "size", "shared")
    candidate_sets = lookup_join(
        eligible_sets, candidate_nodes, ["node"], "semi", "node"
    )
    with_left_set = pairs.join(candidate_sets.hint("merge"), "node")
    with_both_sets = salted_join(
        with_left_set,
        candidate_sets.toDF("other", "other_size", "other_shared"),
        ["other"],
        "inner",
        "node",
    )
    # Wrap the intersection in a generator so that the filter does not evaluate it a second time.
    overlap_expr = (
        "explode(array(size(array_intersect(shared, other_shared)))) AS common"
    )
    overlaps = with_both_sets.selectExpr(
        "node", "other", "size + other_size AS sizes", overlap_expr
    )
    matches = overlaps.where(settings.reached("common", "sizes - common"))
    return matches.selectExpr(
        "node", "other", "common / (sizes - common) AS similarity"
    )


def _verified(pairs: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    return _verify_pairs(pairs, sets, settings).select("node", "other")


def _scan_candidate_pairs(
    entries: DataFrame,
    classes: DataFrame,
    probe_filter: str,
    pair_filter: str,
    settings: JoinSettings,
) -> DataFrame:
    """Return the candidate pairs that share a bucket and pass the positional and sketch filters.

    Each entry `a` that satisfies `probe_filter` is replicated to every slice of its bucket and joined to the
    entries `b` that satisfy `pair_filter`.
    """
    members = scratch_table(
        entries.join(classes.select("node", "size", "private", "sketch"), "node"),
        "members",
    )
    probe_side = derive(
        members.where(probe_filter), slice="explode(sequence(0, slices - 1))"
    )
    salted_side = derive(members, slice="int(pmod(xxhash64(node), slices))")

    # Each sketch bit is the parity of the shingles hashed to it, so Hamming distance <= symmetric difference size.
    hamming_distance = " + ".join(
        f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    max_overlap = "least(a.size - a.passed, b.size - b.passed)"
    join_condition = f"""a.bucket = b.bucket AND a.slice = b.slice AND {pair_filter}
        AND {settings.slack("a.size + b.size", f"a.size + b.size - 2 * {max_overlap}")} >= 0
        AND {settings.slack("a.size + b.size", f"a.private + b.private + {hamming_distance}")} >= 0"""
    candidates = probe_side.alias("a").join(
        salted_side.hint("merge").alias("b"), F.expr(join_condition)
    )
    return candidates.selectExpr(
        "greatest(a.node, b.node) AS node", "least(a.node, b.node) AS other"
    ).distinct()


def _cross_component_candidates(
    entries: DataFrame,
    classes: DataFrame,
    components: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Return the candidate pairs that share a bucket, span two components and pass the overlap bounds.

    At least one side of such a pair is outside the bucket's largest component, so only those entries are
    replicated to every slice.
    """
    labelled = relabel(
        derive(entries, component="node"), "component", components, "node"
    )
    component_sizes = aggregate(labelled, ["bucket", "component"], n="count(*)")
    mixed_buckets = aggregate(
        component_sizes, ["bucket"], parts="count(*)", largest="max_by(component, n)"
    ).where("parts > 1")
    members = lookup_join(
        labelled,
        scratch_table(mixed_buckets, "divided-buckets"),
        ["bucket"],
        "inner",
        "node",
    )
    return _scan_candidate_pairs(
        members, classes, "component <> largest", "a.component <> b.component", settings
    )


def _build_sets_and_classes(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Build the shingle sets and their equivalence classes.

    Sets have one row per distinct id and text. Classes have one row per distinct set that could reach the
    threshold, with its first document and `n_docs`.
    """
    sets = TextBlocks(docs, settings.block_bytes).consult(
        partial(_count_in_block, settings.shingle_words),
        _count_in_corpus,
        partial(_build_set_rows, settings),
        np.dtype(np.uint8),
        from_arrow_schema(_SET_SCHEMA),
    )
    sets = scratch_table(sets, "shingle-sets")
    set_aggs = {
        name: f"first({name})"
        for name in ("size", "private", "list_entries", "prefix", "sketch")
    }
    member_aggs = {
        "node": "min(node)",
        "head": f"min({_DOC_KEY_EXPR})",
        "n_docs": "sum(copies)",
    }
    classes = aggregate(
        sets.where("prefix IS NOT NULL"), ["fingerprint"], **member_aggs, **set_aggs
    )
    return sets, scratch_table(classes, "set-classes")


def _assign_components(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per distinct id and text, with its component id and whether it sorts first in that component."""
    sets, classes = _build_sets_and_classes(docs, settings)
    entries = _prune_entries(_build_bucket_entries(classes, settings), settings)
    components = connected_components(
        _verified(scratch_table(_pairs_with_centres(entries), "pairs"), sets, settings)
    )
    remaining_pairs = scratch_table(
        _cross_component_candidates(entries, classes, components, settings), "pairs"
    )
    if not remaining_pairs.isEmpty():
        components = connected_components(
            _verified(remaining_pairs, sets, settings).union(components)
        )

    representatives = with_component_minimum(
        classes.select("node", "fingerprint", "head"), components, "head"
    ).drop("node")
    doc_metadata = sets.select(
        "node", "fingerprint", "doc_id", "text_hash", "copies", "size"
    )
    return lookup_join(
        doc_metadata, representatives, ["fingerprint"], "left", "node"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "copies",
        "size AS n_shingles",
        "coalesce(head.doc_id, doc_id) AS component_id",
        f"head IS NULL OR head = {_DOC_KEY_EXPR} AS is_head",
    )


def jaccard_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row, with `n_shingles`, `component_id` (the smallest id in the component) and `kept`
    (whether the row is the component's representative).

    Text is tokenised on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width
    produces one shingle. A null or blank text has an empty set and matches nothing, not even another empty set.
    Rows that share an id are each compared by their own text; of rows with the same id and text, at most one is kept.
    Long texts are not truncated, and null ids sort last. Other columns are ignored, and empty input produces
    empty output.
    """
    rows = derive(
        _assign_components(docs, settings), copy="explode(sequence(1, copies))"
    )
    return rows.selectExpr(
        "doc_id", "n_shingles", "component_id", "is_head AND copy = 1 AS kept"
    )


class JaccardJoin(NamedTuple):
    """Result of `jaccard_join`.

    Documents with identical shingle sets form a class, keyed by the id and text hash of its first document.

    `members` has one row per document: `n_shingles`, `class_id`, `class_hash` and `n_links` to other documents.
    `links` has one row per linked pair of classes: the smaller class key, `other_id`, `other_hash` and `similarity`.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> JaccardJoin:
    """Find all pairs of similar documents, grouping identical shingle sets into classes.

    Input is handled as in `jaccard_components`. Duplicate rows link to each other unless their set is empty.
    A cluster of n distinct near-duplicates has up to n^2/2 links, which are computed slice by slice. If only the
    clusters are needed, use `jaccard_components`, which is linear in that case.
    """
    sets, classes = _build_sets_and_classes(docs, settings)
    entries = _prune_entries(_build_bucket_entries(classes, settings), settings)
    candidates = scratch_table(
        _scan_candidate_pairs(entries, classes, "true", "a.node > b.node", settings),
        "pairs",
    )
    class_lookup = classes.select("node", "head", "n_docs")
    links = lookup_join(
        scratch_table(_verify_pairs(candidates, sets, settings), "links"),
        class_lookup,
        ["node"],
        "inner",
        "other",
    )
    links = lookup_join(
        links,
        class_lookup.toDF("other", "other_head", "other_docs"),
        ["other"],
        "inner",
        "node",
    )

    endpoints = links.selectExpr(
        "stack(2, node, other_docs, other, n_docs) AS (node, partners)"
    )
    link_counts = classes.join(
        aggregate(endpoints, ["node"], partners="sum(partners)"), "node", "left"
    )
    link_counts = link_counts.selectExpr(
        "fingerprint", "head", "n_docs - 1 + coalesce(partners, 0) AS n_links"
    )
    doc_metadata = sets.select(
        "node", "fingerprint", "doc_id", "text_hash", "copies", "size"
    )
    with_class = derive(
        lookup_join(doc_metadata, link_counts, ["fingerprint"], "left", "node"),
        head=f"coalesce(head, {_DOC_KEY_EXPR})",
    )
    class_key_exprs = ["head.doc_id AS class_id", "head.text_hash AS class_hash"]
    members = derive(with_class, copy="explode(sequence(1, copies))").selectExpr(
        "doc_id",
        "size AS n_shingles",
        *class_key_exprs,
        "coalesce(n_links, IF(size > 0, copies - 1, 0)) AS n_links",
    )
    canonical_links = links.selectExpr(
        "least(head, other_head) AS head",
        "greatest(head, other_head) AS other",
        "similarity",
    )
    other_key_exprs = ["other.doc_id AS other_id", "other.text_hash AS other_hash"]
    return JaccardJoin(
        members,
        canonical_links.selectExpr(*class_key_exprs, *other_key_exprs, "similarity"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per component, as selected by `jaccard_components`, preserving all input columns."""
    key_exprs = ["xxhash64(doc_id) AS id_hash", "text_hash"]
    duplicate_flags = (
        _assign_components(docs, settings)
        .where("copies > 1 OR NOT is_head")
        .selectExpr(*key_exprs, "is_head")
    )
    rows = docs.selectExpr(
        "struct(*) AS row", "doc_id", "xxhash64(text) AS text_hash"
    ).selectExpr("row", *key_exprs)
    flagged = lookup_join(
        rows,
        scratch_table(duplicate_flags, "verdicts"),
        ["id_hash", "text_hash"],
        "left",
        "id_hash",
    )
    deduplicated = flagged.where("is_head").dropDuplicates(["id_hash", "text_hash"])
    return flagged.where("is_head IS NULL").unionByName(deduplicated).select("row.*")
