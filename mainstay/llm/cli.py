"""CLI for the corpus operators. Inputs, outputs, models and indexes are all Parquet tables.

Each numeric setting of an operator is exposed as an option. The exit status is 2 for invalid input.
"""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.llm.chat import WindowSettings, format_conversations
from mainstay.llm.embedding_dedup import EmbeddingDedupSettings, embedding_components
from mainstay.llm.jaccard import JoinSettings, drop_near_duplicates, jaccard_join
from mainstay.llm.language import (
    LanguageModel,
    LanguageSettings,
    fit_language_classifier,
)
from mainstay.llm.mixing import Mixture, mix_documents
from mainstay.llm.neighbours import BitIndex, IndexSettings, build_index
from mainstay.llm.packing import PackingSettings, assemble_sequences, pack_documents
from mainstay.llm.passages import PassageSettings, remove_repeated_passages
from mainstay.llm.quality import (
    QualityModel,
    QualitySettings,
    drop_poor,
    fit_quality_model,
)
from mainstay.llm.quantization import (
    Codebooks,
    QuantizerSettings,
    encode_vectors,
    fit_codebooks,
    refine_codebooks,
)
from mainstay.llm.resampling import (
    ImportanceModel,
    ResamplingSettings,
    fit_importance_model,
    resample_documents,
)
from mainstay.llm.secret_scan import ScanSettings, redact_secrets
from mainstay.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity_model,
)
from mainstay.session import build_session
from mainstay.sources.storage import exists

Args = argparse.Namespace
Command = Callable[[DataFrame, Args], DataFrame]

TOKENIZER_OPTION = {
    "help": "a tokenizers file; by default the byte-level BPE in TOKENIZER_DIR"
}
LABELS_OPTION = {
    "help": "a table of doc_id and a label of 0 or 1, named toxic or quality"
}
METADATA_OPTION = {
    "nargs": "*",
    "default": (),
    "help": "columns that are inputs beside the text",
}
THRESHOLD_OPTION = {"type": float, "default": 0.5}
CODEBOOKS_OPTION = {"required": True, "help": "the output of learn-codebooks"}
TARGET_OPTION = {"help": "a table of texts to resemble"}
MODEL_OPTION = {
    "help": "a model that was learnt before; by default one is learnt from the input"
}
_COMMANDS: dict[str, tuple[Command, dict]] = {}


def _register_command(
    name: str, settings: type | None = None, **options: dict
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        numeric_fields = (
            field
            for field in (fields(settings) if settings else ())
            if isinstance(field.default, int | float)
        )
        settings_options = {
            field.name: {"type": type(field.default), "default": field.default}
            for field in numeric_fields
        }
        _COMMANDS[name] = (handler, settings_options | options)
        return handler

    return register


def _settings_from_args[Settings](
    settings_cls: type[Settings], args: Args, **overrides: object
) -> Settings:
    return settings_cls(
        **{
            field.name: getattr(args, field.name)
            for field in fields(settings_cls)
            if field.name in args
        }
        | overrides
    )


def _load_or_train_model(
    train: Command, docs: DataFrame, args: Args, training_option: str = "labels"
) -> DataFrame:
    if bool(getattr(args, training_option)) == bool(args.model):
        raise InputError(f"give either --{training_option} or --model")
    return (
        docs.sparkSession.read.parquet(args.model) if args.model else train(docs, args)
    )


def _parse_source_weight(option: str) -> tuple[str, float]:
    source, _, weight = option.rpartition("=")
    return source, float(weight)


@_register_command(
    "learn-toxicity", ToxicitySettings, labels={**LABELS_OPTION, "required": True}
)
def _train_toxicity_model(docs: DataFrame, args: Args) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and write the model."""
    labels = docs.sparkSession.read.parquet(args.labels)
    return fit_toxicity_model(
        docs, labels, _settings_from_args(ToxicitySettings, args)
    ).to_table(docs.sparkSession)


@_register_command(
    "drop-toxic",
    ToxicitySettings,
    labels=LABELS_OPTION,
    model=MODEL_OPTION,
    threshold=THRESHOLD_OPTION,
)
def _drop_toxic(docs: DataFrame, args: Args) -> DataFrame:
    """Filter out toxic documents."""
    return drop_toxic(
        docs,
        ToxicityModel.from_table(
            _load_or_train_model(_train_toxicity_model, docs, args)
        ),
        args.threshold,
    )


@_register_command(
    "learn-quality",
    QualitySettings,
    labels={**LABELS_OPTION, "required": True},
    metadata=METADATA_OPTION,
)
def _train_quality_model(docs: DataFrame, args: Args) -> DataFrame:
    """Train a quality classifier on the labelled documents and write the model."""
    labels = docs.sparkSession.read.parquet(args.labels)
    return fit_quality_model(
        docs, labels, _settings_from_args(QualitySettings, args)
    ).to_table(docs.sparkSession)


@_register_command(
    "drop-poor",
    QualitySettings,
    labels=LABELS_OPTION,
    metadata=METADATA_OPTION,
    model=MODEL_OPTION,
    threshold=THRESHOLD_OPTION,
)
def _drop_low_quality(docs: DataFrame, args: Args) -> DataFrame:
    """Filter out low-quality documents."""
    return drop_poor(
        docs,
        QualityModel.from_table(_load_or_train_model(_train_quality_model, docs, args)),
        args.threshold,
    )


@_register_command(
    "explain-quality",
    QualitySettings,
    labels=LABELS_OPTION,
    metadata=METADATA_OPTION,
    model=MODEL_OPTION,
)
def _explain_quality(docs: DataFrame, args: Args) -> DataFrame:
    """Report how words, metadata and each structure statistic contribute to each document's quality log-odds."""
    model = QualityModel.from_table(
        _load_or_train_model(_train_quality_model, docs, args)
    )
    return docs.select("doc_id", model.explain(docs).alias("causes")).select(
        "doc_id", "causes.*"
    )


@_register_command(
    "learn-importance", ResamplingSettings, target={**TARGET_OPTION, "required": True}
)
def _train_importance_model(docs: DataFrame, args: Args) -> DataFrame:
    """Fit importance weights for a target corpus relative to the input documents and write the model."""
    target = docs.sparkSession.read.parquet(args.target)
    return fit_importance_model(
        docs, target, _settings_from_args(ResamplingSettings, args)
    ).to_table(docs.sparkSession)


@_register_command(
    "resample", ResamplingSettings, target=TARGET_OPTION, model=MODEL_OPTION
)
def _resample(docs: DataFrame, args: Args) -> DataFrame:
    """Select documents that resemble a target corpus using importance resampling."""
    model_df = _load_or_train_model(_train_importance_model, docs, args, "target")
    return resample_documents(
        docs,
        ImportanceModel.from_table(
            model_df, _settings_from_args(ResamplingSettings, args)
        ),
    )


@_register_command("learn-languages", LanguageSettings)
def _train_language_classifier(docs: DataFrame, args: Args) -> DataFrame:
    """Train a language classifier on the documents with a lang label and write the model."""
    return fit_language_classifier(
        docs, _settings_from_args(LanguageSettings, args)
    ).to_table(docs.sparkSession)


@_register_command("tag-languages", LanguageSettings, model=MODEL_OPTION)
def _tag_languages(docs: DataFrame, args: Args) -> DataFrame:
    """Add a predicted language to every document."""
    model_df = (
        docs.sparkSession.read.parquet(args.model)
        if args.model
        else _train_language_classifier(docs, args)
    )
    return docs.withColumn(
        "predicted", LanguageModel.from_table(model_df).predict(F.col("text"))
    )


@_register_command(
    "join-similar",
    JoinSettings,
    result={"choices": ["members", "links"], "default": "members"},
)
def _run_similarity_join(docs: DataFrame, args: Args) -> DataFrame:
    """List each document's duplicate group and link count, or the similarity links between groups."""
    return getattr(
        jaccard_join(docs, _settings_from_args(JoinSettings, args)), args.result
    )


@_register_command("drop-near-duplicates", JoinSettings)
def _drop_near_duplicates(docs: DataFrame, args: Args) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs, _settings_from_args(JoinSettings, args))


@_register_command("cut-repeats", PassageSettings)
def _drop_repeated_passages(docs: DataFrame, args: Args) -> DataFrame:
    """Remove passages that also appear in an earlier document."""
    return remove_repeated_passages(docs, _settings_from_args(PassageSettings, args))


@_register_command("redact", ScanSettings, mark={"default": "[SECRET]"})
def _redact(docs: DataFrame, args: Args) -> DataFrame:
    """Replace credentials with a placeholder."""
    return redact_secrets(docs, args.mark, _settings_from_args(ScanSettings, args))


@_register_command(
    "mix",
    Mixture,
    weights={
        "type": _parse_source_weight,
        "nargs": "+",
        "required": True,
        "metavar": "SOURCE=WEIGHT",
    },
)
def _mix(docs: DataFrame, args: Args) -> DataFrame:
    """Downsample or upsample each source to match its mixture weight."""
    return mix_documents(
        docs, _settings_from_args(Mixture, args, weights=dict(args.weights))
    )


@_register_command(
    "pack",
    PackingSettings,
    tokenizer=TOKENIZER_OPTION,
    shuffle_seed={"type": int, "help": "pack in shuffled epochs"},
)
def _pack(docs: DataFrame, args: Args) -> DataFrame:
    """Tokenise documents and pack them into padded sequences."""
    return assemble_sequences(
        pack_documents(
            docs, _settings_from_args(PackingSettings, args), args.tokenizer
        ),
        args.length,
    )


@_register_command("format-chats", WindowSettings, tokenizer=TOKENIZER_OPTION)
def _format_chats(turns: DataFrame, args: Args) -> DataFrame:
    """Format conversations as training windows with loss masks."""
    return format_conversations(
        turns, _settings_from_args(WindowSettings, args), args.tokenizer
    )


@_register_command(
    "search", IndexSettings, queries={"required": True}, k={"type": int, "default": 20}
)
def _search(vectors: DataFrame, args: Args) -> DataFrame:
    """Find each query's nearest embeddings by inner product."""
    queries = vectors.sparkSession.read.parquet(args.queries)
    return build_index(vectors, _settings_from_args(IndexSettings, args)).search(
        queries, args.k
    )


@_register_command("build-index", IndexSettings)
def _build_index(vectors: DataFrame, args: Args) -> DataFrame:
    """Build and write a reusable search index of embeddings."""
    return build_index(vectors, _settings_from_args(IndexSettings, args)).to_table()


@_register_command(
    "search-index", queries={"required": True}, k={"type": int, "default": 20}
)
def _search_index(index: DataFrame, args: Args) -> DataFrame:
    """Find each query's nearest embeddings in an existing index."""
    return BitIndex.from_table(index).search(
        index.sparkSession.read.parquet(args.queries), args.k
    )


@_register_command(
    "group-embeddings",
    EmbeddingDedupSettings,
    within={"help": "a column in which linked rows must agree"},
)
def _cluster_embeddings(vectors: DataFrame, args: Args) -> DataFrame:
    """Cluster embeddings by cosine similarity."""
    return embedding_components(
        vectors, args.within, _settings_from_args(EmbeddingDedupSettings, args)
    )


@_register_command("learn-codebooks", QuantizerSettings)
def _train_codebooks(vectors: DataFrame, args: Args) -> DataFrame:
    """Train product quantization codebooks on all embeddings."""
    return fit_codebooks(
        vectors, _settings_from_args(QuantizerSettings, args)
    ).to_table(vectors.sparkSession)


@_register_command(
    "refine-codebooks",
    codebooks=CODEBOOKS_OPTION,
    rounds={"type": int, "default": QuantizerSettings.rounds},
)
def _refine_codebooks(vectors: DataFrame, args: Args) -> DataFrame:
    """Continue training saved codebooks on the same or new embeddings."""
    codebooks = Codebooks.from_table(vectors.sparkSession.read.parquet(args.codebooks))
    return refine_codebooks(vectors, codebooks, args.rounds).to_table(
        vectors.sparkSession
    )


@_register_command(
    "compress",
    codebooks=CODEBOOKS_OPTION,
    group={"help": "a column by which to sum the errors"},
)
def _compress(vectors: DataFrame, args: Args) -> DataFrame:
    """Quantize each embedding to one byte per subvector."""
    return encode_vectors(
        vectors,
        Codebooks.from_table(vectors.sparkSession.read.parquet(args.codebooks)),
        args.group,
    )


@_register_command("decompress", codebooks=CODEBOOKS_OPTION)
def _decompress(codes: DataFrame, args: Args) -> DataFrame:
    """Reconstruct approximate embeddings from quantized codes."""
    codebooks = Codebooks.from_table(codes.sparkSession.read.parquet(args.codebooks))
    return codes.select("vec_id", codebooks.decode(F.col("code")).alias("embedding"))


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        "mainstay.llm", description="Prepare text corpora for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, spec in {
            "input": {"required": True},
            "output": {"required": True},
            **options,
        }.items():
            subparser.add_argument(f"--{flag.replace('_', '-')}", **spec)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if exists(spark, args.output):
            raise InputError(f"{args.output} exists already")
        args.run(spark.read.parquet(args.input), args).write.parquet(args.output)
    except InputError as error:
        print(f"mainstay.llm: {error}", file=sys.stderr)
        return 2
    return 0
