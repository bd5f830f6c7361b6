"""Pipeline that converts raw documents into packed training sequences.

Each stage's output is checkpointed as Parquet on shared storage before the next stage reads it, so losing an
executor recomputes at most the current stage. Every stage except the last passes extra columns through, regardless
of their names, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from mainstay.llm.corpus import read_corpus_table, read_documents
from mainstay.llm.jaccard import drop_near_duplicates
from mainstay.llm.mixing import mix_documents
from mainstay.llm.packing import PackingSettings, pack_documents
from mainstay.llm.secret_scan import redact_secrets
from mainstay.llm.toxicity import drop_toxic, fit_toxicity_model
from mainstay.sources.storage import scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Texts are scored without truncation, and duplicate rows get the same prediction. Null and empty texts have no terms.
    """
    return drop_toxic(
        docs,
        fit_toxicity_model(
            read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Each cluster keeps one row with the smallest id, even if that row is duplicated. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential in the full text with a placeholder. All rows are kept, and null text stays null."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to reach each source's target share. Copies keep their original id.

    Null counts as its own source, null or empty texts have zero weight, and identical rows are sampled equally often.
    """
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into sequences of 1,024 tokens, splitting long documents across sequences.

    Duplicate rows are assigned to different shuffled epochs. A null or empty text produces a single EOS token.
    """
    return pack_documents(docs, PackingSettings(shuffle_seed=42))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, mix and pack the corpus, and return the packed document chunks with their token ids."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
