"""Computes corpus-wide aggregates per hash and returns them to the documents that contain each hash.

Exploding a corpus to one row per hash, grouping and joining back shuffles about 40 bytes per word. Instead, texts
are hash-partitioned into blocks. Each block pre-aggregates its hashes and packs them into one request per hash
range; each range aggregates the requests from all blocks and responds to each one. A hash that occurs in a third
of all documents is therefore sent only once per block, and duplicate texts are spread across blocks.

With very many blocks, requests would shrink to single hashes and a hot key would skew its range. Above
`spark.mainstay.directBlocks` blocks, requests therefore go through relays, an intermediate aggregation stage. With
n blocks, no task then sends or receives more than about sqrt(n) requests: 5,000 for 100 TB of text.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mainstay.llm.arrays import to_binary_array, to_byte_buffer, run_offsets
from mainstay.operators.frames import aggregate, derive

BLOCK_BYTES = 4 << 20
# 512 GB of text. At this size a request holds about five hashes, and its row overhead roughly equals the cost of relaying them.
MAX_DIRECT_BLOCKS = 1 << 17
_ROW_BYTES = 32
_REQUEST_SCHEMA = "asker long, range long, keys binary, values binary"
_RESPONSE_SCHEMA = "asker long, range long, values binary"


def _build_requests(
    requester_id: pa.Scalar,
    hashes: np.ndarray,
    values: np.ndarray,
    num_ranges: int,
    key_type: type,
) -> pa.Table:
    """Split sorted hashes and their values into equal-width hash ranges, with one request row per non-empty range."""
    hash_range = ((hashes >> 32) * np.uint64(num_ranges) >> 32).astype(np.int64)
    offsets = run_offsets(hash_range)
    return pa.table(
        {
            "asker": np.full(len(offsets) - 1, requester_id.as_py()),
            "range": hash_range[offsets[:-1]],
            "keys": to_binary_array(hashes.astype(key_type), offsets),
            "values": to_binary_array(values, offsets),
        }
    )


@dataclass(frozen=True)
class _RequestAggregator:
    """Aggregates request values by key and produces one response row per request."""

    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    value_type: np.dtype

    def values_of(self, table: pa.Table) -> np.ndarray:
        return to_byte_buffer(table["values"])[0].view(self.value_type)

    def _replies(self, requests: pa.Table, results: np.ndarray) -> pa.Table:
        offsets = to_byte_buffer(requests["values"])[1] // self.value_type.itemsize
        return requests.select(["asker", "range"]).append_column(
            "values", to_binary_array(results, offsets)
        )

    def _spelled_out(
        self, results: np.ndarray, request_values: np.ndarray
    ) -> np.ndarray:
        return np.where(
            results == np.zeros((), self.value_type), request_values, results
        )

    def _pooled(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct hashes in the requests, their aggregated values, and each key's index into them."""
        keys = to_byte_buffer(requests["keys"])[0].view(np.uint64)
        values = self.values_of(requests)
        hashes, first_indices, inverse_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
        return (
            hashes,
            self._spelled_out(self.combine(keys, values), values)[first_indices],
            inverse_indices,
        )

    def directly(self, requests_df: DataFrame) -> DataFrame:
        """Aggregate requests with 32-bit keys in a single stage, one hash range per task."""

        def build_responses(requests: pa.Table) -> pa.Table:
            return self._replies(
                requests,
                self.combine(
                    to_byte_buffer(requests["keys"])[0].view(np.uint32),
                    self.values_of(requests),
                ),
            )

        return requests_df.groupBy("range").applyInArrow(
            build_responses, _RESPONSE_SCHEMA
        )

    def by_relay(self, requests_df: DataFrame, fan_in: int) -> DataFrame:
        """Aggregate requests with 64-bit keys in `fan_in` ranges. Each relay pre-aggregates one range of `fan_in` blocks."""

        def merge_requests(requests: pa.Table) -> pa.Table:
            hashes, values, _ = self._pooled(requests)
            return _build_requests(
                requests["relay"][0], hashes, values, fan_in * fan_in, np.uint32
            )

        def build_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            _, values, inverse_indices = self._pooled(requests)
            return self._replies(
                requests,
                self._spelled_out(self.values_of(responses.sort_by("range")), values)[
                    inverse_indices
                ],
            )

        by_relay = derive(
            requests_df, relay=f"asker DIV {fan_in} * {fan_in} + range"
        ).groupBy("relay")
        responses_df = self.directly(
            by_relay.applyInArrow(merge_requests, _REQUEST_SCHEMA)
        )
        return by_relay.cogroup(responses_df.groupBy("asker")).applyInArrow(
            build_responses, _RESPONSE_SCHEMA
        )


class TextBlocks:
    """Deduplicated (`doc_id`, `text`) rows with `text_hash` and a `copies` count, partitioned into evenly sized blocks.

    Any `extra_columns` are passed through and are part of the deduplication key.
    """

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        extra_columns: Sequence[str] = (),
    ):
        rows = docs.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "text", *extra_columns
        )
        total_bytes = rows.selectExpr(
            f"coalesce(sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}), 0)"
        ).first()[0]
        self.count = max(
            math.ceil(total_bytes / block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        self.relayed = self.count > int(
            docs.sparkSession.conf.get(
                "spark.mainstay.directBlocks", str(MAX_DIRECT_BLOCKS)
            )
        )
        partitioned = derive(
            rows, block=f"pmod(xxhash64(doc_id, text), {self.count})"
        ).repartition("block")
        deduplicated = aggregate(
            partitioned, ["block", "doc_id", "text", *extra_columns], copies="count(*)"
        )
        self._rows = derive(deduplicated, text_hash="xxhash64(text)")

    def consult(
        self,
        extract_hashes: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
        finalize: Callable[[pa.Table, np.ndarray], pa.Table],
        value_type: np.dtype,
        schema: StructType | str,
    ) -> DataFrame:
        """Aggregate values by hash across blocks, then apply `finalize` to each block and the results for its hashes.

        `extract_hashes` returns a block's distinct 64-bit hashes in ascending order and a value for each. `combine`
        receives the keys and values of one range from many blocks, and returns one result per value. Results must
        be valid inputs to `combine`, and an all-zero result means the input value is unchanged. Keys may be
        truncated to the low 32 bits of the hash, so a few hashes in ten thousand collide: use the results to find
        candidates, not to confirm matches.
        """
        aggregator = _RequestAggregator(combine, value_type)
        num_ranges, key_type = (
            (math.ceil(math.sqrt(self.count)), np.uint64)
            if self.relayed
            else (self.count, np.uint32)
        )

        def build_block_requests(block: pa.Table) -> pa.Table:
            return _build_requests(
                block["block"][0], *extract_hashes(block), num_ranges, key_type
            )

        def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return finalize(block, aggregator.values_of(responses.sort_by("range")))

        by_block = self._rows.groupBy("block")
        requests_df = by_block.applyInArrow(build_block_requests, _REQUEST_SCHEMA)
        responses_df = (
            aggregator.by_relay(requests_df, num_ranges)
            if self.relayed
            else aggregator.directly(requests_df)
        )
        return by_block.cogroup(responses_df.groupBy("asker")).applyInArrow(
            finalize_block, schema
        )
