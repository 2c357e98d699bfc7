"""Judge documents by their own text and by the company they keep.

A logistic regression over shape features (symbols, capitals, repetition, word lengths)
gives every document a probability of being good. Sites pool those probabilities: a host's
level is estimated from its documents, a path's from its own and its host's, each shrunk
towards the level above it by as much as sites of that size vary by chance (empirical
Bayes). The document's odds are then shifted by how its path differs from the whole
corpus. A site with few documents therefore says little, and a good document on a bad site
can still pass.

Everything is built-in SQL and Spark ML. The text is read once, without a shuffle; after
that rows hold a dozen numbers, and sites are sums combined map-side, so one site may own a
third of all documents.

Defined results: null text counts as empty. Null hosts and paths are sites of their own.
Without labels of both kinds, every document gets probability 0.5 from the classifier.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.expressions import let
from fleetcast.session import run_dir

FEATURES = ("symbols", "capitals", "digits", "bangs", "word_length", "log_words", "distinct_words", "repeated_lines")


def shape_features(text: Column) -> list[Column]:
    """Numbers between about 0 and 10, in the order of ``FEATURES``."""
    body = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(body), F.lit(1))
    share = lambda pattern: 1 - F.length(F.regexp_replace(body, pattern, "")) / size
    words = F.split(F.trim(body), r"\s+")
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(line) > 0)
    distinct = lambda items: F.size(F.array_distinct(items)) / F.greatest(F.size(items), F.lit(1))
    by_words = let(words, lambda w: F.struct(F.size(w).alias("n"), distinct(w).alias("distinct")))
    return [
        (share(r"[^\p{L}\p{N}\s.,;:!?'-]+") * 10).alias("symbols"),
        (share(r"\p{Lu}+") * 10).alias("capitals"),
        (share(r"[0-9]+") * 10).alias("digits"),
        (share("!+") * 10).alias("bangs"),
        by_words.alias("_words"),
        let(lines, lambda ls: 1 - distinct(ls)).alias("repeated_lines"),
        size.alias("_size"),
    ]


def document_features(docs: DataFrame, host: Column, path: Column, key: str, text: str) -> DataFrame:
    shaped = docs.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"), *shape_features(F.col(text)))
    return shaped.select(
        "id", "host", "path", "symbols", "capitals", "digits", "bangs",
        F.least(F.col("_size") / F.col("_words.n") / 2, F.lit(10.0)).alias("word_length"),
        F.log1p(F.col("_words.n")).alias("log_words"), F.col("_words.distinct").alias("distinct_words"), "repeated_lines",
    )


def shrunk(rows: DataFrame, site: list[str], above: str, level: str) -> DataFrame:
    """Adds ``level``: the mean ``p`` of the other documents of the row's site, shrunk
    towards the column ``above``. The site's weight follows from how much sites differ
    beyond chance (method of moments)."""
    p, prior = F.col("p"), F.col(above)
    sites = rows.groupBy(*site).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("p").alias("_sum"), F.sum(p * (1 - p)).alias("_noise"), F.avg(above).alias("_above"))
    gap = F.col("_sum") / F.col("_n") - F.col("_above")
    total = sites.agg(
        F.sum(F.col("_n") * gap * gap - F.col("_noise") / F.col("_n")).alias("between"), F.sum("_n").alias("n"),
        F.sum(F.col("_n") * F.col("_above") * (1 - F.col("_above"))).alias("spread")).first()
    n = total["n"] or 1
    between, spread = max((total["between"] or 0.0) / n, 1e-4), max((total["spread"] or 0.0) / n, 1e-4)
    strength = max(spread / between - 1, 1.0)  # how many documents the level above counts for
    same = [F.col(f"_site_{c}").eqNullSafe(F.col(c)) for c in site]
    renamed = sites.select(*(F.col(c).alias(f"_site_{c}") for c in site), "_n", "_sum")
    joined = rows.join(renamed, same)
    others = (F.col("_sum") - p + strength * prior) / (F.col("_n") - 1 + strength)
    return joined.withColumn(level, others).drop("_n", "_sum", *(f"_site_{c}" for c in site))


def judge_by_site(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, threshold: float = 0.5, most_labels: int = 20_000,
    key: str = "doc_id", text: str = "text", good: str = "quality",
) -> DataFrame:
    """One row per document: key, ``p_text`` (classifier), ``host_level``, ``path_level``,
    ``p_good`` and ``kept``. The classifier is fitted on at most ``most_labels`` labelled
    documents, those with the smallest key hash; sites are counted over all documents."""
    spark = docs.sparkSession
    folder = run_dir(spark, "site-quality")
    document_features(docs, host, path, key, text).write.parquet(f"{folder}/features")
    shaped = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spark.read.parquet(f"{folder}/features"))
    known = labels.filter(F.col(good).isNotNull()).select(F.col(key).alias("id"), F.col(good).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(most_labels)
    train = shaped.join(known, "id").select("features", "label")
    if train.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.001, maxIter=100).fit(train)
        scored = model.transform(shaped).withColumn("p", vector_to_array("probability")[1])
    else:
        scored = shaped.withColumn("p", F.lit(0.5))
    scored.select("id", "host", "path", F.least(F.greatest("p", F.lit(1e-6)), F.lit(1 - 1e-6)).alias("p")).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    overall = scored.agg(F.avg("p")).first()[0] or 0.5
    levels = shrunk(scored.withColumn("overall", F.lit(overall)), ["host"], "overall", "host_level")
    levels = shrunk(levels, ["host", "path"], "host_level", "path_level")
    log_odds = lambda p: F.log(p / (1 - p))
    odds = log_odds(F.col("p")) + log_odds(F.col("path_level")) - log_odds(F.lit(overall))
    return levels.select(
        F.col("id").alias(key), F.col("p").alias("p_text"), "host_level", "path_level", (1 / (1 + F.exp(-odds))).alias("p_good")
    ).withColumn("kept", F.col("p_good") >= threshold)
