"""Read files of any size as a DataFrame of chunks, so that no task has to hold a whole file in memory.

A files DataFrame has `file_path` and `file_bytes` columns. If it also has `position`, each file is the concatenation
of its rows in that order: a row at position -1 holding the BOM, if any, followed by chunks of complete lines.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from mainstay.operators.frames import aggregate
from mainstay.operators.joins import lookup_join
from mainstay.sources.storage import checkpoint

CHUNK_BYTES = 1 << 20


def _normalize_path(uri: str) -> str:
    return f"regexp_replace(url_decode(replace({uri}, '+', '%2B')), '^([a-z0-9]+:)///', '$1/')"


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame's input file paths, including the empty files that the scan skips."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark).selectExpr(
        f"{_normalize_path('value')} AS file_path"
    )


def _group_lines_into_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group each input split's lines into chunks. Positions increase and never exceed a chunk's true byte offset."""
    current_split, position = None, 0
    for batch in batches:
        uris, split_starts, lines = batch.columns
        chunk_ids = np.cumsum(pc.binary_length(lines).to_numpy() + 1) // CHUNK_BYTES
        keys = np.stack(
            [
                uris.dictionary_encode().indices.to_numpy(),
                split_starts.to_numpy(),
                chunk_ids,
            ]
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(keys).any(axis=0)) + 1, len(batch)]
        ):
            if current_split != (
                chunk_split := (uris[start].as_py(), split_starts[start].as_py())
            ):
                current_split = chunk_split
                position = chunk_split[1] + (chunk_split[1] > 0)
            content = (
                pc.binary_join(pa.ListArray.from_arrays([start, end], lines), b"\n")[
                    0
                ].as_py()
                + b"\n"
            )
            yield pa.record_batch(
                {
                    "uri": [current_split[0]],
                    "position": [position],
                    "content": [content],
                }
            )
            position += len(content)


def read_chunks(spark: SparkSession, path: str, name_glob: str = "*") -> DataFrame:
    """Read the files at or under a path or glob as chunks. Files not matching `name_glob` are listed but not read."""
    text_df = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=name_glob
    )
    lines_df = text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    chunks_df = checkpoint(
        lines_df.mapInArrow(
            _group_lines_into_chunks, "uri string, position long, content binary"
        )
    )
    chunks_df = chunks_df.selectExpr(
        f"{_normalize_path('uri')} AS file_path", "position", "content"
    )

    # The text reader strips the BOM and hides a missing trailing newline. Infer both from the file size.
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    read_stats_df = aggregate(
        chunks_df, ["file_path"], bytes="sum(length(content))", last="max(position)"
    )
    sizes_df = files_df.selectExpr("path AS file_path", "length").join(
        read_stats_df, "file_path", "left"
    )
    size_diff = "length - coalesce(bytes, 0)"
    corrections_df = sizes_df.selectExpr(
        "file_path",
        f"{size_diff} IN (2, 3) AS marked",
        f"IF({size_diff} IN (-1, 2), last, NULL) AS unended",
    )
    bom_rows_df = _list_input_files(files_df).selectExpr(
        "file_path", "-1L AS position", "X'' AS content"
    )
    return lookup_join(
        bom_rows_df.unionByName(chunks_df),
        checkpoint(corrections_df),
        ["file_path"],
        row_id="position",
    ).selectExpr(
        "file_path",
        "position",
        """CASE WHEN position < 0 AND marked THEN X'EFBBBF'
           WHEN position = unended THEN substring(content, 1, length(content) - 1) ELSE content END AS file_bytes""",
    )


def is_chunked(files_df: DataFrame) -> bool:
    return "position" in files_df.columns


def chunk_id_column(files_df: DataFrame) -> str:
    """Return the column a join can use to distribute a file's rows across partitions."""
    return "position" if is_chunked(files_df) else "file_path"


def one_row_per_file(files_df: DataFrame) -> DataFrame:
    """Return one metadata row per file, without the file contents."""
    return (files_df.filter("position < 0") if is_chunked(files_df) else files_df).drop(
        "position", "file_bytes"
    )


def _hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, chunks in groupby(
        (row for batch in batches for row in zip(*batch.columns)), itemgetter(0)
    ):
        digest, size = hashlib.sha256(), 0
        for _, chunk in chunks:
            digest.update(chunk.as_buffer())
            size += chunk.as_buffer().size
        yield pa.record_batch(
            {"file_path": [path], "size_bytes": [size], "sha256": [digest.hexdigest()]}
        )


def file_digests(files_df: DataFrame) -> DataFrame:
    """Compute each file's `size_bytes` and `sha256`. SHA-256 is sequential, so one task streams a file's chunks."""
    if not is_chunked(files_df):
        size_sql = "bigint(length(file_bytes)) AS size_bytes"
        return files_df.selectExpr(
            "file_path", size_sql, "sha2(file_bytes, 256) AS sha256"
        )
    partitioned_df = files_df.repartition("file_path")
    sorted_df = partitioned_df.sortWithinPartitions("file_path", "position").select(
        "file_path", "file_bytes"
    )
    return sorted_df.mapInArrow(
        _hash_chunks, "file_path string, size_bytes long, sha256 string"
    )
