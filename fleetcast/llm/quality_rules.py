"""Keep documents that read like trusted text: simple counts first, then a likelihood
ratio between two n-gram models.

Tokens and token pairs are hashed into a fixed number of buckets. One multinomial is
counted over all documents, one over trusted documents; a document's score is the mean
log ratio of its n-grams, so length does not matter, and one fixed threshold decides
every document. Counting and scoring are built-in SQL; the two models are arrays of
``buckets`` numbers, whatever the corpus size, and travel inside the plan.

Defined results: null text has no words and fails the base rules, like any text of fewer
than 50 words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.expressions import let, number_list

WORD = r"[^\x20\x09-\x0D]+"
#: Runs of letters and digits, or runs of other visible characters.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least twice."""

    def covered(pairs: Column) -> Column:
        # pairs: (hash, position) of all windows, sorted, so equal windows are neighbours.
        same = lambda a, b: F.coalesce(F.get(pairs, a)["h"] == F.get(pairs, b)["h"], F.lit(False))
        repeated = F.filter(pairs, lambda _, i: same(i, i - 1) | same(i, i + 1))
        starts = F.sort_array(F.transform(repeated, lambda p: p["i"]))
        first = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        return F.aggregate(
            starts, first,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(width), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    def count(ws: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(ws) - width)
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(ws, i + k) for k in range(width))))
        with_place = lambda hs: F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        any_repeat = lambda hs: F.size(F.array_distinct(hs)) < F.size(hs)
        return F.when(
            F.size(ws) > width,
            let(hashes, lambda hs: F.when(any_repeat(hs), let(with_place(hs), covered)).otherwise(0)),
        ).otherwise(0)

    return let(words, count)


def base_counts(text: Column) -> dict[str, Column]:
    """Columns over ``text`` and an array column ``words`` of its words."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    return {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long"),
        "n_repeat_words": repeated_window_words(F.col("words")).cast("long"),
    }


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Buckets of all tokens and of all pairs of neighbouring tokens."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))

    def both(ts: Column) -> Column:
        single = F.transform(ts, lambda t: F.pmod(F.xxhash64(t), F.lit(buckets)).cast("int"))
        pair = F.transform(ts, lambda t, i: F.pmod(F.xxhash64(t, F.get(ts, i + 1)), F.lit(buckets)).cast("int"))
        return F.concat(single, pair)

    return let(tokens, both)


def ngram_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = 1 << 14, trusted_docs: int = 10_000, smoothing: float = 1.0,
    key: str = "doc_id", text: str = "text",
) -> list[float]:
    """Log of trusted over raw n-gram probability per bucket. The raw model counts every
    document. The trusted model counts at most ``trusted_docs`` of the keys in
    ``trusted``, those with the smallest key hash, which bounds the broadcast key list."""
    keys = trusted.select(F.col(key)).distinct().orderBy(F.xxhash64(key), key).limit(trusted_docs)
    keys = F.broadcast(keys.withColumn("is_trusted", F.lit(1)))
    counted = (
        docs.select(key, text).join(keys, key, "left")
        .select("is_trusted", F.explode(ngram_buckets(F.col(text), buckets)).alias("bucket"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("is_trusted").alias("trusted"))
    )
    raw, good = [smoothing] * buckets, [smoothing] * buckets
    for row in counted.collect():  # one row per bucket
        raw[row["bucket"]] += row["raw"]
        good[row["bucket"]] += row["trusted"]
    import math

    gap = math.log(sum(raw)) - math.log(sum(good))
    return [round(math.log(g) - math.log(r) + gap, 6) for g, r in zip(good, raw, strict=True)]


def judge_documents(
    docs: DataFrame, log_ratios: list[float], threshold: float = -0.5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: the base counts, ``base_failed``, the mean log ratio
    ``score`` (null without tokens) and ``kept``."""
    body = F.col(text)
    counted = docs.select(key, text, words_of(body).alias("words"))
    counted = counted.select(key, text, *(c.alias(n) for n, c in base_counts(body).items()))
    table = number_list(log_ratios)
    total = let(table, lambda t: F.aggregate(
        ngram_buckets(body, len(log_ratios)), F.lit(0.0), lambda a, b: a + F.get(t, b)))
    size = F.size(F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(TOKEN), F.lit(0)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("score", F.when(size > 0, total / (2 * size)))
        .withColumn("kept", ~failed & F.coalesce(F.col("score") >= threshold, F.lit(False)))
        .drop(text)
    )
