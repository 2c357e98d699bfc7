"""The text operators applied to the stored tables. Each job takes ``(spark,
tables_folder)`` and returns a DataFrame over the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import (
    language, mixing, near_text, near_vectors, packing, pieces, quality_rules, secret_scan, site_quality, token_store, url_filter,
)
from fleetcast.session import run_dir
from fleetcast.sources.tables import read_table

END_OF_DOCUMENT = 2


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Reading order of all documents, mixed by source; scarce sources are repeated."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, by a network that has seen three quarters of them."""
    docs = read_table(spark, tables, "documents")
    held_out = language.held_out(F.col("doc_id"))
    model = language.train_language_model(docs.filter(~held_out).select("doc_id", "text", "lang"))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of exact and near-copies among all documents."""
    return near_text.near_copies(read_table(spark, tables, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document given its text, its source and its language within the source.
    The table has no URL, so source and language stand in for host and path."""
    docs = read_table(spark, tables, "documents")
    return site_quality.judge_by_site(docs, read_table(spark, tables, "labels"), host=F.col("source"), path=F.col("lang"))


def near_vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of near-identical embeddings."""
    return near_vectors.near_vectors(read_table(spark, tables, "embeddings"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def document_secrets(spark: SparkSession, tables: str, ledger: str | None = None, known: bool = False) -> DataFrame:
    """Credentials in every document, found once per distinct text. The ledger of scanned texts
    is written to the folder ``ledger``; if it is ``known`` from an earlier run, only texts
    and rules that it lacks are scanned and added."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    ledger = ledger or run_dir(spark, "secret-ledger")
    earlier = spark.read.parquet(ledger) if known else None
    secret_scan.scan_unseen(docs, earlier).write.mode("append").parquet(ledger)
    found = secret_scan.findings(docs, spark.read.parquet(ledger)).select("doc_id", "secret_spans")
    of_kind = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secret_spans", lambda s: s["rank"] < len(secret_scan.BASE_RULES))
    return found.select(
        "doc_id", *(of_kind(r.kind).alias(f"n_{r.kind}") for r in secret_scan.BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans"),
    )


def sampled_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(docs, model)
    lossless = pieces.decode_pieces(F.col("piece_ids"), model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), lossless.alias("lossless"), "piece_ids")


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document, with documents labelled good as the target."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    trusted = read_table(spark, tables, "labels").filter("quality = 1")
    return quality_rules.judge_documents(docs, quality_rules.ngram_log_ratios(docs, trusted))


def token_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents, look every document up and read it back."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    store = run_dir(spark, "token-store")
    token_store.write_tokens(docs, store, tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT)
    found = token_store.read_tokens(spark, store, docs.select("doc_id"))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs, run_dir(spark, "packing"), tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(read_table(spark, tables, "pages"), model)
