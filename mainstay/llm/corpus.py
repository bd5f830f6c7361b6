"""Helpers for reading corpus tables and updating document text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mainstay.operators.joins import spread
from mainstay.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings` or `conversations` from `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across cores if it is a single moderately sized file."""
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def with_updated_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the `row` struct with its text replaced, updating `n_chars` (if present) where the text changed."""
    row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField(
            "n_chars",
            F.expr("IF(new_text <=> row.text, row.n_chars, length(new_text))"),
        )
    # Explode a single-element array so Spark does not re-evaluate the text expression for every reference.
    return (
        df.select("row", F.explode(F.array(text)).alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
