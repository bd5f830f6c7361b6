"""Shared storage: checkpoints, scratch folders and small JSON documents, on any Hadoop file system."""

import json
import re
import tempfile
import uuid
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from mainstay.errors import InputError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which every executor reaches and which outlives any of them.

    Only a local session may leave it unset, and then gets a temporary folder until the application ends.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="mainstay-")
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary subfolder of the shared folder that is deleted on application exit."""
    path = f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame like `checkpoint`, but as Parquet for compression, size statistics and column pruning."""
    path = f"{scratch_folder(df.sparkSession, prefix)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its file system scheme, matching how Spark reports paths."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise InputError if the path contains anything other than Spark output, since overwriting would delete it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        spark_output_count = count_glob_matches(spark, f"{path}/{{part-*,_*,.*,*=*}}")
        if len(file_system.listStatus(hadoop_path)) > spark_output_count:
            raise InputError(f"{path} holds files that are not an earlier output")


def committed_folders(
    spark: SparkSession, prefix: str, marker: str = "_SUCCESS"
) -> list[str]:
    """List the names of `<prefix>*` folders that contain a marker file, by default Spark's success marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{prefix}*/{marker}")
    # A stream can create thousands of folders, so fetch the listing from the JVM as a single string.
    marker_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(pattern)
    )
    return re.findall(
        f"([^/]+)/{marker}",
        spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(marker_paths),
    )


def committed_numbers(spark: SparkSession, prefix: str) -> list[int]:
    """Return the number N of each committed `<prefix>N` folder, in ascending order."""
    return sorted(
        int(name.removeprefix(prefix.rpartition("/")[2]))
        for name in committed_folders(spark, prefix)
    )


def _json_default(value: object) -> object:
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    raise TypeError(f"{type(value).__name__} has no JSON form")


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write or overwrite a JSON document. NaN and infinity are rejected before the file is modified."""
    text = json.dumps(
        document, indent=2, ensure_ascii=False, allow_nan=False, default=_json_default
    )
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON document, raising InputError if it is missing or invalid, such as after a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise InputError(f"{path} does not exist")
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError as error:
        raise InputError(f"{path} is not valid JSON: {error}") from error
    finally:
        stream.close()


def read_job_state(spark: SparkSession, path: str) -> dict:
    """Return the state saved by a job's previous run, or an empty dict if it is missing or partially written."""
    try:
        return read_json(spark, path)
    except InputError:
        return {}


def pin_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Persist the settings of an incrementally updated table, and reject later runs with different settings."""
    path = f"{folder}/settings.json"
    if not exists(spark, path):
        if count_glob_matches(spark, f"{folder}/*"):
            raise InputError(
                f"{folder} is not empty and names no settings; build it anew in another folder"
            )
        write_json(spark, path, settings)
    elif (pinned := read_json(spark, path)) != settings:
        raise InputError(
            f"{folder} was started with {pinned}; use a new folder for {settings}"
        )
