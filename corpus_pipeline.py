"""From raw documents to training tokens.

Each stage takes all documents its predecessor kept, with the columns of ``documents``, and
its result is written to the cluster's shared folder before the next stage starts, so a
lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import language, mixing, near_text, pieces, secret_scan
from fleetcast.llm.jobs import tokenizer_path
from fleetcast.session import run_dir
from fleetcast.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or no language clearly ahead.
    Where only one language is labelled, every text with letters counts as that language."""
    model = language.train_language_model(docs.select("doc_id", "text", "lang"))
    if model is None:  # nothing to learn from: only texts without letters can be rejected
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, model)
    return found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= language.LEAST_SCORE)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but one document of every group of exact or near-copies."""
    copies = near_text.near_copies(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document is dropped."""
    ledger = run_dir(spark, "secret-ledger")
    secret_scan.scan_unseen(docs).write.parquet(ledger)
    found = secret_scan.findings(docs, spark.read.parquet(ledger))
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secret_spans")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in the order of the mix, and keep their ``position`` in it; those of scarce
    sources appear more than once."""
    mixed = mixing.mix_sources(docs)
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select(*docs.columns, "position")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled piece ids of every document, in the order of the mix. Files are read back in any
    order, so the documents are sorted again."""
    ordered = docs.repartitionByRange("position").sortWithinPartitions("position")
    encoded = pieces.encode_pieces(ordered, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("position", "doc_id", "source", "piece_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("mixing", mix_by_source),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
