"""Scan document versions for credentials, each distinct content once per rule.

Every version is addressed by the SHA-256 of its text. The ledger holds, per content
address, the rules already applied and the spans they found; a scan applies only rules
the ledger has not seen for that content, and ``findings`` joins the ledger back to every
document that carries the content. Re-running after new versions arrive, or after one
rule changes, therefore costs only the new pairs.

Everything is built-in SQL. A content shared by a third of all documents is reduced by
map-side aggregation before the scan, and joined back by a join that adaptive execution
can split.

Defined results: null text is scanned as empty text and has no spans. Repeated documents
each get their own row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.session import run_dir

from fleetcast.llm.expressions import let

SPAN = "struct<start:int,rank:int,end:int,kind:string>"


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` (leftmost, non-overlapping) whose ``group`` has at least
    ``least`` characters. ``version`` changes whenever the rule does."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}/{self.version}"

    def spans(self, text: Column, rank: int) -> Column:
        """Spans in code points, end exclusive. The gaps between matches and the matches
        alternate, so their running length gives each start."""
        pattern = F.lit(self.pattern)

        def place(hits: Column) -> Column:
            found = F.arrays_zip(
                F.transform(F.split(text, self.pattern, -1), F.length).alias("gap"),
                F.transform(hits, F.length).alias("size"),
                F.transform(F.regexp_extract_all(text, pattern, F.lit(self.group)), F.length).alias("held"),
            )
            start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

            def step(done: Column, m: Column) -> Column:
                at = done["at"] + m["gap"]
                span = F.struct(at.alias("start"), F.lit(rank).alias("rank"), (at + m["size"]).alias("end"),
                                F.lit(self.kind).alias("kind"))
                kept = F.when(m["held"] >= self.least, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
                return F.struct((at + F.coalesce(m["size"], F.lit(0))).alias("at"),
                                F.concat(done["spans"], kept).alias("spans"))

            return F.aggregate(found, start, step, lambda done: done["spans"])

        hits = F.regexp_extract_all(text, pattern, F.lit(0))
        return F.when(text.rlike(self.pattern), let(hits, place)).otherwise(F.array().cast(f"array<{SPAN}>"))


#: Assigned passwords and keys, cloud access keys, long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

_KEY_NAME = r"[A-Z\x20]{0,30}PRIVATE\x20KEY-----"
_BASE64 = r"[A-Za-z0-9+/=]"
#: Line ends, also as written inside a quoted string.
_BREAK = r"(?:[\x20\t]*+(?:\r?\n|(?:\\++[rn])++))"
_GAP = r"(?:\s|\\++[rn])"
#: A private key from its first line to its last. Without a last line it ends with the base64
#: text: long words of it and the shorter rest, which otherwise must fill a line.
PRIVATE_KEY = (
    rf"-----BEGIN\x20{_KEY_NAME}(?:"
    rf"[^-]*+(?:-(?!----)[^-]*+)*+-{{5,}}END\x20{_KEY_NAME}"
    rf"|(?:{_GAP}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:{_GAP}*+{_BASE64}{{16,}}+)++(?:[\x20\t]++{_BASE64}++)?+)?+"
    rf"(?:{_BREAK}++{_BASE64}++(?={_BREAK}|[\x20\t\"']*+\z))?+)"
)

#: Private key blocks, prefixed service tokens, signed web tokens.
EXTRA_RULES = (
    SecretRule("pem", PRIVATE_KEY, version=2),
    SecretRule("prefixed", r"\b(gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|glpat-[A-Za-z0-9_-]{20,})"),
    SecretRule("jwt", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + EXTRA_RULES


def content_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(
    docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = RULES, text: str = "text"
) -> DataFrame:
    """New ledger rows (``content``, ``rules``, ``spans``) for every content and rule that
    ``ledger`` lacks. The caller appends them to the stored ledger. With a ledger, contents
    are compared by address first; while the new ones are few, no text moves but theirs."""
    body = F.coalesce(F.col(text), F.lit(""))
    contents = docs.select(body.alias("body"), content_address(F.col(text)).alias("content"))
    wanted = F.array(*(F.lit(r.id) for r in rules))
    if ledger is None:
        todo = contents.dropDuplicates(["content"]).withColumn("todo", wanted)
    else:
        seen = ledger.groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        none = F.array().cast("array<string>")
        unseen = (contents.select("content").distinct().join(seen, "content", "left")
                  .select("content", F.array_except(wanted, F.coalesce("seen", none)).alias("todo")).filter(F.size("todo") > 0))
        # Written first, so that its size is known when the texts are looked up.
        folder = run_dir(docs.sparkSession, "unseen-contents")
        unseen.write.parquet(folder)
        todo = contents.join(docs.sparkSession.read.parquet(folder), "content").dropDuplicates(["content"])
    spans = F.concat(*(
        F.when(F.array_contains("todo", r.id), r.spans(F.col("body"), rank))
        .otherwise(F.array().cast(f"array<{SPAN}>")) for rank, r in enumerate(rules)
    ))
    return todo.select("content", F.col("todo").alias("rules"), spans.alias("spans"))


def findings(
    docs: DataFrame, ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES, text: str = "text"
) -> DataFrame:
    """``docs`` with ``secret_spans`` (added or replaced): what the current ``rules`` found in each text, by
    start and then rule order."""
    current = F.array(*(F.lit(r.id) for r in rules))
    found = (
        ledger.filter((F.size("spans") > 0) & F.arrays_overlap("rules", current))
        .select("content", F.explode("spans").alias("s"), "rules")
        .filter(F.exists("rules", lambda r: F.array_contains(current, r) & r.startswith(F.concat(F.col("s.kind"), F.lit("/")))))
        .groupBy("content").agg(F.sort_array(F.collect_set("s")).alias("secret_spans"))
        .withColumnRenamed("content", "found_content")
    )
    # As a column of its own, the address spares callers who drop the text its shuffle.
    addressed = docs.drop("secret_spans").withColumn("_content", content_address(F.col(text)))
    joined = addressed.join(found, F.col("_content") == F.col("found_content"), "left").drop("_content", "found_content")
    return joined.withColumn("secret_spans", F.coalesce("secret_spans", F.array().cast(f"array<{SPAN}>")))


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"]).alias("out"),
        )

    cleaned = F.aggregate(spans, start, step,
                          lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)
