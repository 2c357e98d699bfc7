"""Stages of the corpus pipeline on small made-up rows."""

import numpy as np

import corpus_pipeline
from fleetcast.llm.jobs import tokenizer_path
from fleetcast.llm.pieces import PieceSampler

SYLLABLES = {"aa": ["tha", "ing", "er"], "bb": ["çou", "été", "le"]}


def write(rng, lang, size=600):
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(size // 8))


def kept(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}


def test_a_single_labelled_language_is_kept(spark):
    rng = np.random.default_rng(1)
    rows = [(i, write(rng, "aa"), "aa") for i in range(40)]
    assert kept(spark, [*rows, (90, "123 456", "aa"), (91, None, None)]) == set(range(40))


def test_texts_without_a_leading_language_are_dropped(spark):
    rng = np.random.default_rng(2)
    rows = [(i, write(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    halves = [(200 + i, (write(rng, "aa", 3000).encode()[:1024] + write(rng, "bb", 3000).encode()[:1024]).decode(errors="ignore"), None)
              for i in range(5)]
    assert kept(spark, [*rows, *halves, (300, "123 456", "aa")]) == set(range(120))


def corpus(spark, scratch):
    """Made-up documents of three sources, one of them large, with copies and a secret."""
    rng = np.random.default_rng(3)
    rows = [(i, write(rng, "aa", 400), "aa", "big" if i % 4 else "small" if i % 8 else "tiny") for i in range(400)]
    rows += [(1000 + i, rows[i][1], "aa", "big") for i in range(5)] + [(2000, "12 34", "aa", "big"), (2001, None, None, None)]
    rows.append((3000, write(rng, "aa", 400) + " password = hunter2222", "aa", "small"))
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(5).write.parquet(scratch + "/documents.parquet")
    return {r[0]: r for r in rows}


def test_stages_one_by_one(spark, scratch):
    corpus(spark, scratch)
    docs = spark.read.parquet(scratch + "/documents.parquet")
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    kept = {r.doc_id for r in one.collect()}
    assert one.columns == docs.columns
    assert all((i in kept) != (1000 + i in kept) for i in range(5)) and len(kept) == docs.count() - 5
    clean = corpus_pipeline.redact_secrets(spark, docs, scratch)
    texts = {r.doc_id: r for r in clean.collect()}
    assert clean.columns == docs.columns and len(texts) == docs.count()
    assert "hunter2222" not in texts[3000].text and texts[3000].n_chars == len(texts[3000].text)
    mixed = corpus_pipeline.mix_by_source(spark, docs, scratch)
    assert mixed.columns == [*docs.columns, "position"] and {r.doc_id for r in mixed.collect()} == set(texts)


def test_the_result_keeps_the_order_of_the_mix(spark, scratch):
    rows = corpus(spark, scratch)
    result = corpus_pipeline.run(spark, scratch)
    found = result.orderBy("position").collect()
    assert len({r.position for r in found}) == len(found)
    assert {r.doc_id % 1000 if r.doc_id < 2000 else r.doc_id for r in found} == {*range(400), 3000}
    known = PieceSampler(tokenizer_path("piece_bpe_32k.model"), 0.5)
    assert all(known.decode(r.piece_ids) == rows[r.doc_id][1] for r in found if r.doc_id != 3000)
    # Every file is sorted, and files do not overlap.
    files = {}
    for r in result.selectExpr("position", "_metadata.file_path as file").collect():
        files.setdefault(r.file, []).append(r.position)
    assert all(part == sorted(part) for part in files.values())
    ranges = sorted((min(part), max(part)) for part in files.values())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
