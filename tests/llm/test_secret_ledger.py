"""The registered secret query against plain Python, and its ledger over several runs. All
credentials are made up."""

import re
from hashlib import sha256

from fleetcast.llm import jobs

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
TEXTS = [
    "password = hunter2222 PASSWD:'abc' Api-Key: no apikey=\"qwertz123\"", "AKIA" + "Q" * 16 + " AKIAshort", "é🎉 token: " + "0a" * 20,
    None, "", "secret=secret=abcdefgh", "AKIA" + "7" * 30 + "f" * 24, "x" * 3000 + " secret: zzzzzz", "tokentoken:123456 api_key='1.2-3_4='",
]


def base_spans(text):
    spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def rows(found):
    return {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in found.collect()}


def test_counts_and_spans_over_two_runs(spark, scratch):
    write = lambda some: spark.createDataFrame(some, "doc_id long, text string, secret_spans string").coalesce(1).write.mode("append").parquet(
        scratch + "/documents.parquet")
    docs = [(i, text, "x") for i, text in enumerate(TEXTS)]
    expected = {}
    for i, text, _ in docs:
        spans = base_spans(text or "")
        count = lambda kind: sum(s[1] == kind for s in spans)
        expected[i] = (count(0), count(1), count(2), sha256(",".join(s[2] for s in spans).encode()).hexdigest())
    write(docs[:5])
    first = rows(jobs.document_secrets(spark, scratch, scratch + "/ledger"))
    assert first == {i: expected[i] for i in range(5)}
    write(docs[5:])
    assert rows(jobs.document_secrets(spark, scratch, scratch + "/ledger", known=True)) == expected
    ledger = spark.read.parquet(scratch + "/ledger")
    scanned = ledger.count()
    assert scanned == len(TEXTS) - 1 == ledger.select("content").distinct().count()  # null and empty are one text
    jobs.document_secrets(spark, scratch, scratch + "/ledger", known=True)
    assert spark.read.parquet(scratch + "/ledger").count() == scanned
