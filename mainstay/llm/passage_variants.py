"""Finds repeats between variants: runs of windows that differ from the first occurrence of their signature.

Variants are split into pieces with a single signature, which is their bucket key. Every distinct piece is a member of
its bucket. It is also a probe if earlier variants contain enough of its shingles and a match could mark another word
as repeated.

In a small bucket, probes are compared with all members. In a hot bucket, they are compared only with a few early
members, the leaders, so the cost is linear rather than quadratic in the bucket size. A probe that is still unresolved
usually needs a rare shingle, its anchor, to match, and moves to the sub-bucket of members that contain that shingle.
Sub-buckets are processed the same way. Only a probe with no useful anchor, or one still unresolved after `_MAX_SPLITS`
splits, is compared with all members of its last bucket, one partition (panel) at a time. This fallback ensures that
no match is missed.
"""

import math
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from mainstay.llm import passage_pieces
from mainstay.llm.blocks import TextBlocks
from mainstay.llm.passage_windows import PassageSettings, merge_spans
from mainstay.operators.frames import aggregate, derive
from mainstay.operators.joins import BLOOM_WORDS, lookup_join
from mainstay.sources.storage import scratch_table

_MAX_SPLITS = 2
_PIECES_PER_TASK = 1 << 14
_PIECE_COLUMNS = ["doc_id", "text_hash", "start_word", "center", "text"]
_EARLIEST_PIECE_EXPR = f"min(struct({', '.join(_PIECE_COLUMNS)}))"
# Per-bucket probe statistics carried on each member row.
_PROBE_STATS_COLUMNS = ["bucket", "n_seekers", "exhaustive"]


def _salt_expr(count: int | str) -> str:
    """Return a SQL expression that hashes the pieces of a bucket into `count` partitions."""
    return f"pmod(xxhash64(bucket, doc_id, text_hash, start_word), {count})"


def _build_pieces(
    variants: DataFrame, known_matches: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Split variants into pieces: all members, plus the probes that could extend `known_matches`."""
    text_keys = ["doc_id", "text_hash"]
    repeats = aggregate(
        merge_spans(known_matches, text_keys),
        text_keys,
        repeats="sort_array(collect_list(struct(start_word, end_word)))",
    )
    clipped_repeats_expr = """transform(
        filter(repeats, span -> span.end_word > start_word AND span.start_word < start_word + n_words),
        span -> struct(greatest(span.start_word - start_word, 0), least(span.end_word - start_word, n_words)))"""
    annotated = derive(
        lookup_join(variants, repeats, text_keys, "left", "start_word"),
        repeats="coalesce(repeats, array())",
    )
    annotated = derive(annotated, repeats=clipped_repeats_expr, holder_hash="text_hash")
    pieces = TextBlocks(
        annotated, settings.block_bytes, ["holder_hash", "start_word", "repeats"]
    ).consult(
        partial(passage_pieces.ask_holders, settings),
        passage_pieces.answer_holders,
        partial(passage_pieces.cut_pieces, settings),
        passage_pieces.HOLDER_DTYPE,
        from_arrow_schema(passage_pieces.PIECE_SCHEMA),
    )
    return scratch_table(pieces, "pieces")


def _filter_candidate_members(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep the members whose `doc_id` is lower than that of at least one probe in their bucket."""
    probe_stats = aggregate(
        probes,
        ["bucket"],
        last_id="max(doc_id)",
        n_seekers="count(*)",
        exhaustive="max(exhaustive)",
    )
    return lookup_join(
        members, scratch_table(probe_stats, "demand"), ["bucket"], "inner", "doc_id"
    ).where("doc_id < last_id")


def _deduplicate_members(
    pieces: DataFrame, probes: DataFrame, variants: DataFrame
) -> DataFrame:
    """Join candidate members to their text and deduplicate them, keeping the earliest occurrence."""
    join_keys = ["doc_id", "variant"]
    texts = (
        variants.selectExpr("doc_id", "xxhash64(text) AS variant", "text")
        .repartition(*join_keys)
        .distinct()
    )
    members = _filter_candidate_members(
        pieces.where("variant IS NOT NULL").drop("text", "marks"), probes
    ).join(texts, join_keys)
    members = derive(members, text="substring(text, int(first_byte) + 1, int(n_bytes))")
    deduplicated = aggregate(
        members,
        [*_PROBE_STATS_COLUMNS, "center", "text"],
        origin="min(struct(doc_id, text_hash, start_word))",
    )
    return deduplicated.select(*_PROBE_STATS_COLUMNS, "center", "text", "origin.*")


def _build_bloom_filter(probes: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the probes' buckets. Its size is capped; saturation only adds false positives."""
    bloom = np.zeros(min(probes.count(), BLOOM_WORDS), np.int64)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(bucket, {shift}) & 63))"
        for shift in passage_pieces.BLOOM_SHIFTS
    )
    words = aggregate(
        probes, [f"pmod(bucket, {len(bloom)}) AS word"], bits=f"bit_or({mask})"
    ).toArrow()
    bloom[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom


def _get_sub_bucket_members(
    members: DataFrame, probes: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the members of the sub-buckets that the probes moved to. Text is joined only to candidate members.

    A member belongs to one sub-bucket per shingle, but few of those are probed, so a Bloom filter prunes the list.
    """
    parents = scratch_table(probes.selectExpr("parent AS bucket").distinct(), "parents")
    parent_members = lookup_join(
        members.select("bucket", *_PIECE_COLUMNS), parents, ["bucket"], "semi", "doc_id"
    )
    parent_members = derive(parent_members, member="xxhash64(bucket, center, text)")
    schema = derive(parent_members, sub_buckets="CAST(NULL AS ARRAY<BIGINT>)").schema
    bloom_broadcast = members.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(probes)
    )
    annotated = parent_members.mapInArrow(
        lambda batches: passage_pieces.with_sub_buckets(
            settings, bloom_broadcast.value, batches
        ),
        schema,
    )
    parent_members = scratch_table(annotated, "crowds")
    candidates = _filter_candidate_members(
        parent_members.selectExpr(
            "doc_id", "member", "explode(array_distinct(sub_buckets)) AS bucket"
        ),
        probes,
    )
    return candidates.join(
        parent_members.select("member", *_PIECE_COLUMNS), ["doc_id", "member"]
    ).select(*_PROBE_STATS_COLUMNS, *_PIECE_COLUMNS)


def _plan_buckets(
    members: DataFrame, settings: PassageSettings, allow_split: bool
) -> DataFrame:
    """Plan the comparisons for each bucket.

    `crowded` flags hot buckets and `met` counts the members to compare against. `panels` and `slices` are the numbers
    of member and probe partitions.
    """
    is_hot_expr = f"{allow_split} AND NOT exhaustive AND count(*) > {settings.leaders}"
    buckets = aggregate(
        members,
        _PROBE_STATS_COLUMNS,
        first_id="min(doc_id)",
        crowded=is_hot_expr,
        met=f"IF({is_hot_expr}, {settings.leaders}, count(*))",
        panels=f"IF({is_hot_expr}, 1, ceil(count(*) / {settings.slice_pieces}))",
        slices=f"ceil(n_seekers / {settings.slice_pieces})",
    )
    return scratch_table(buckets, "buckets")


def _verify_buckets(
    probes: DataFrame, members: DataFrame, buckets: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Verify each slice of probes against all members of its bucket, or only the leaders if the bucket is hot."""
    plan_columns = ["bucket", "crowded", "panels", "slices"]
    probes, members = (
        lookup_join(
            side,
            buckets.select(*plan_columns, "first_id"),
            ["bucket"],
            "inner",
            "doc_id",
        )
        for side in (probes, members)
    )
    salted_members = derive(members.where("crowded"), lane=_salt_expr(settings.leaders))
    leaders = aggregate(
        salted_members, [*plan_columns, "lane"], leader=_EARLIEST_PIECE_EXPR
    ).select(*plan_columns, "leader.*")
    candidates = (
        members.where("NOT crowded")
        .select(*plan_columns, *_PIECE_COLUMNS)
        .unionByName(leaders)
    )
    explode_range = "explode(sequence(0L, {} - 1))".format
    candidates = derive(
        candidates,
        panel=_salt_expr("panels"),
        slice=explode_range("slices"),
        seeks="false",
    )
    probes = derive(
        probes.where("doc_id > first_id"),
        panel=explode_range("panels"),
        slice=_salt_expr("slices"),
        seeks="true",
    )
    cells = derive(
        probes.unionByName(candidates, allowMissingColumns=True),
        cell="xxhash64(bucket, panel, slice)",
    )

    n_pieces = buckets.selectExpr(
        "coalesce(sum(n_seekers * panels + met * slices), 0)"
    ).first()[0]
    n_partitions = max(
        math.ceil(n_pieces / _PIECES_PER_TASK),
        cells.sparkSession.sparkContext.defaultParallelism,
    )
    sort_columns = ["cell", "seeks", *_PIECE_COLUMNS]
    sorted_cells = (
        cells.select(*sort_columns, "bucket", "crowded", "marks")
        .repartition(n_partitions, "cell")
        .sortWithinPartitions(sort_columns)
    )
    outcomes = sorted_cells.mapInArrow(
        partial(passage_pieces.meet, settings),
        from_arrow_schema(passage_pieces.OUTCOME_SCHEMA),
    )
    return scratch_table(outcomes, "outcomes")


def find_variant_matches(
    variants: DataFrame, known_matches: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Find matches beyond `known_matches` between variants and earlier variants that share a signature."""
    pieces = _build_pieces(variants, known_matches, settings)
    matches = []
    probes = derive(pieces.where("variant IS NULL"), exhaustive="false")
    members = _deduplicate_members(pieces, probes, variants)
    for depth in range(_MAX_SPLITS + 1):
        members = scratch_table(members, "members")
        outcomes = _verify_buckets(
            probes,
            members,
            _plan_buckets(members, settings, depth < _MAX_SPLITS),
            settings,
        )
        matches.append(
            outcomes.where("source_id IS NOT NULL").select(known_matches.columns)
        )
        probes = outcomes.where("bucket IS NOT NULL")
        if probes.isEmpty():
            break
        members = _get_sub_bucket_members(members, probes, settings)
    return reduce(DataFrame.unionByName, matches)
