"""Queries that run the corpus operators with standard settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mainstay.llm.corpus import read_corpus_table, read_documents
from mainstay.llm.embedding_dedup import embedding_components
from mainstay.llm.jaccard import JoinSettings, jaccard_components
from mainstay.llm.language import fit_language_classifier
from mainstay.llm.mixing import mixing_report
from mainstay.llm.neighbours import build_index
from mainstay.llm.packing import pack_documents
from mainstay.llm.passages import find_repeated_passages
from mainstay.llm.quality import QualitySettings, fit_quality_model
from mainstay.llm.quantization import compress_vectors
from mainstay.llm.resampling import (
    ResamplingSettings,
    fit_importance_model,
    importance_ranks,
)
from mainstay.llm.secret_scan import PATTERNS, find_secrets
from mainstay.llm.toxicity import fit_toxicity_model


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _build_predictions(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC-32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_index",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return piece_checksums(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus, capped at two epochs per source."""
    return mixing_report(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those spans, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each id divisible by 20, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter("vec_id % 20 = 0"), k=20)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings with the same label and a cosine similarity of at least 0.98."""
    return embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), within="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one of five folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_predictions(docs, held_out, model.score(F.col("text")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out the labels of one of three folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return _build_predictions(
        docs,
        held_out,
        fit_quality_model(docs, labels, QualitySettings(metadata=["n_chars"])).score(
            docs
        ),
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all exact or near-duplicate occurrences of passages of at least 50 words shared by multiple documents."""
    return find_repeated_passages(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of four folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    prediction = fit_language_classifier(docs.filter(~held_out)).predict(F.col("text"))
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("best")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_components(docs, JoinSettings(shingle_words=3, threshold=0.9))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code in hex, squared error, total label error, and the codebook digest."""
    codes_df, codebooks = compress_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), group="label"
    )
    digest_expr = f"'{codebooks.sha256}' AS codebooks_sha256"
    return codes_df.selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "group_error AS label_error",
        digest_expr,
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's unigram importance weight against the benchmark, and rank the sampled 10%."""
    docs = read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return importance_ranks(
        docs, fit_importance_model(docs, benchmark, ResamplingSettings(longest_run=1))
    )
