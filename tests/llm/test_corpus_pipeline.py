"""All stages over a small folder of odd documents, whose extra columns bear names that operators use."""

from __future__ import annotations

import random

import corpus_pipeline

NAMES = ["score", "_row", "copy", "mix_order", "ids", "doc"]


def write_tables(spark, folder, rows, labels):
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in NAMES)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def document(key, text, source="web"):
    return (key, text, "en", source, len(text or ""), *(f"{name} of {key}" for name in NAMES))


def test_stages_keep_rows_whole(spark, tmp_path):
    rng = random.Random(4)
    good = [" ".join(rng.choice("the river runs along green hills and old stone bridges near quiet towns".split())
                     + ("." if k % 9 == 8 else "") for k in range(120)) for _ in range(80)]
    bad = ["".join(rng.choice("$%#@|{}<>=~^0123456789 ") for _ in range(500)) for _ in range(80)]
    rows = [document(i, t, rng.choice(["web", "books", None])) for i, t in enumerate(good + bad)]
    odd = [document(900, None), document(901, ""), document(902, " \n"), document(None, good[3]), document(903, good[4] * 300)]
    write_tables(spark, tmp_path, rows + rows[:5] + odd, [(i, int(i < 80), 0) for i in range(160)] + [(None, 1, 0), (901, None, 0)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    before = {row.asDict()["doc_id"]: row for row in docs.where("doc_id IS NOT NULL").collect()}
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.schema.fieldNames() == docs.schema.fieldNames(), name
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept = docs.collect()
        assert all(row == before[row.doc_id] for row in kept if row.doc_id is not None), name
        sizes.append(len(kept))
    assert {row.doc_id for row in kept} <= {None, 903, *range(80)}
    assert sizes[0] == 80 + 5 + 2 and sizes[1] in (80, 81)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert len(encoded) == len(kept) and all(row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
