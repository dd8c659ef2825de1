"""Near-duplicate texts: ProbMinHash signatures, banding and exact verification.

Every text is a set of weighted word shingles.  Each shingle is a Poisson process whose rate is its
weight; its arrivals fall on random signature components, and a component keeps the shingle that
arrives first.  Two signatures agree in a component with the probability Jaccard similarity of the
texts.  Arrivals later than the last filled component change nothing, so a text stops early.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.graph import components
from rillflow.llm.shingles import mix, shingles, text_slices
from rillflow.session import run_folder, ship_package

WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 40, 8          # a pair at similarity 0.8 misses every band once in 1,500, at 0.85 once in 300,000
BLOCK = 128                  # texts of a large candidate group that are compared at a time


def shingle_weights(hashes: np.ndarray) -> np.ndarray:
    """Weight of each shingle, from 1 to 2, the same in every text that holds it."""
    return 1.0 + (hashes & np.uint64(255)).astype(np.float64) / 255.0


def prob_minhash(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int, size: int) -> np.ndarray:
    """``n`` signatures of ``size`` shingle hashes each; texts without shingles keep zeros.

    ``owner`` (ascending text numbers), ``hashes`` and ``weights`` describe the shingles.
    """
    best, who = np.full(n * size, np.inf), np.zeros(n * size, np.uint64)
    last = np.full(n, np.inf)  # arrival time of the latest filled component of each text
    state, time = mix(hashes + np.uint64(1)), np.zeros(len(hashes))
    while len(owner):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p(-(state >> np.uint64(11)).astype(np.float64) * 2.0**-53) / weights
        open_ = time < last[owner]
        owner, hashes, weights, state, time = (x[open_] for x in (owner, hashes, weights, state, time))
        slot = owner * size + ((mix(state ^ np.uint64(0xA5A5A5A5)) >> np.uint64(32)) * np.uint64(size)
                               >> np.uint64(32)).astype(np.int64)
        np.minimum.at(best, slot, time)
        first = best[slot] == time
        who[slot[first]] = hashes[first]
        texts = owner[np.diff(owner, prepend=-1) > 0]
        last[texts] = best.reshape(n, size)[texts].max(axis=1)
    return who.reshape(n, size)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` signature components; the band number is part of the key."""
    parts = signatures.reshape(len(signatures), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _sketches(bands: int, rows: int, words: int):
    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            for start, part in text_slices(texts):
                owner, hashes = shingles(part, words)
                keys = band_keys(prob_minhash(owner, hashes, shingle_weights(hashes), len(part), bands * rows),
                                 bands, rows)
                filled = np.bincount(owner, minlength=len(part)) > 0
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(filled * bands)).astype(np.int32),
                                                 pa.array(keys[filled].ravel()))
                ids = [batch.column(c).slice(start, len(part)) for c in ("id", "key", "k1", "k2")]
                yield pa.RecordBatch.from_arrays([*ids, lists], names=["id", "key", "k1", "k2", "bands"])
    return run


def _shingle_sets(words: int):
    def run(batches):
        for batch in batches:
            for start, part in text_slices(batch.column("text")):
                owner, hashes = shingles(part, words)
                ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(part)))) * 8
                sets = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [
                    None, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(hashes.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(part)), batch.column("cluster").slice(start, len(part)),
                     sets.cast(pa.binary())], names=["id", "cluster", "shingles"])
    return run


def linking_pairs(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs of sets with Jaccard similarity of at least ``similarity`` that span all groups of linked sets.

    Each set is compared with all sets not yet in its group, so no link is missed, while a group of
    n copies needs only n - 1 comparisons and gives n - 1 pairs.
    """
    sizes = np.array([len(s) for s in sets])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    group, found = np.arange(len(sets)), []
    marked = np.zeros(terms.max() + 1 if len(terms) else 1, np.int64)
    for i in range(len(sets) - 1):
        rest = group != group[i]
        rest[:i] = False
        if not rest.any():
            continue
        own = terms[starts[i]: starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[terms], starts)
        marked[own] = 0
        for j in np.flatnonzero(rest & (shared >= similarity * (sizes + sizes[i] - shared) - 1e-9)):
            if group[j] != group[i]:
                found.append((i, int(j)))
                group[group == group[j]] = group[i]
    return found


def _verify(similarity: float):
    def run(table: pa.Table) -> pa.Table:
        cluster, ids = table.column("cluster").to_numpy(), table.column("id").to_numpy()
        order = np.lexsort((ids, cluster))
        sets = [np.frombuffer(table.column("shingles")[int(i)].as_py(), np.uint64) for i in order]
        cluster, ids = cluster[order], ids[order]
        edges = np.append(np.flatnonzero(np.diff(cluster, prepend=cluster[0] - 1)), len(cluster))
        pairs = [(ids[a + i], ids[a + j]) for a, b in zip(edges[:-1], edges[1:])
                 for i, j in linking_pairs(sets[a:b], similarity)]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()),
                         "b": pa.array([p[1] for p in pairs], pa.int64())})
    return run


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row``, written once so that every later read sees the same numbers."""
    path = os.path.join(run_folder(docs.sparkSession, "numbered-rows"), "rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                          similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(id, class_id, kept)`` for every row: texts linked by Jaccard similarity share a class.

    Texts are sets of ``words``-word shingles; two texts link from ``similarity`` on, and class_id is
    the smallest id reachable over links.  ``kept`` marks exactly one row of each class, one whose id is
    the class_id.  Null texts and texts without words link with nothing and are kept.  A row that
    occurs twice is returned twice.  Ids may be null or shared by different texts.  Columns other than the two named are ignored; an empty table gives no rows.

    Equal texts are merged before anything else, so thousands of copies cost one signature.  Texts
    that share a band form candidate groups; groups are verified in blocks of bounded size.
    """
    numbered = number_rows(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    return _row_classes(numbered, "id", "text", words, similarity, bands, rows).select(
        F.col("key").alias(id_col), "class_id", "kept")


def _row_classes(numbered: DataFrame, id_col: str, text_col: str, words: int = WORDS, similarity: float = SIMILARITY,
                 bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(_row, key, class_id, kept)`` for every numbered row; ``key`` is its id.  Rows link by number, not by id."""
    spark = numbered.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "near-duplicates")
    rows_in = numbered.select(F.col("_row").alias("id"), F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    keyed = rows_in.withColumns({"k1": F.xxhash64("text"), "k2": F.xxhash64("text", F.lit(1))})
    (keyed.mapInArrow(_sketches(bands, rows, words), "id long, key long, k1 long, k2 long, bands array<long>")
          .write.parquet(os.path.join(folder, "sketches")))
    sketches = spark.read.parquet(os.path.join(folder, "sketches"))
    texts = sketches.where(F.size("bands") > 0).groupBy("k1", "k2").agg(
        F.min(F.struct(F.isnull("key").alias("unnamed"), "key", "id")).alias("head"), F.first("bands").alias("bands"))
    texts = texts.withColumn("first", F.col("head.id"))

    members = texts.select("first", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("first").alias("head"), F.count("*").alias("n")).where("n > 1")
    candidates = components(members.join(shared, "band").select("first", "head").distinct(), "first", "head")
    candidates = candidates.checkpoint()

    clusters = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sets = (rows_in.drop("key").join(candidates.select(F.col("node").alias("id"), F.col("component").alias("cluster")), "id")
                   .mapInArrow(_shingle_sets(words), "id long, cluster long, shingles binary"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    units = (sets.join(clusters.withColumnRenamed("component", "cluster"), "cluster").withColumn("block", block)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .withColumn("unit", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(4096)))
                             .otherwise(F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))))
                 .select("unit", "cluster", "id", "shingles"))
    links = units.groupBy("unit").applyInArrow(_verify(similarity), "a long, b long")
    classes = components(links)

    labelled = texts.select("k1", "k2", "first", "head").join(classes, F.col("first") == F.col("node"), "left")
    heads = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min("head").alias("class_head"))
    labelled = labelled.join(heads, "component", "left").select("k1", "k2", F.coalesce("class_head", "head").alias("head"))
    return (sketches.select("id", "key", "k1", "k2").join(labelled, ["k1", "k2"], "left")
            .select(F.col("id").alias("_row"), "key", F.when(F.isnull("head"), F.col("key")).otherwise(F.col("head.key")).alias("class_id"),
                    F.coalesce(F.col("head.id") == F.col("id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate class and whether it is the one to keep."""
    return near_duplicate_groups(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each near-duplicate class left: one with the smallest doc_id."""
    numbered = number_rows(docs.select(F.struct("*").alias("doc")))  # no column of theirs can clash with the number
    dropped = _row_classes(numbered, "doc.doc_id", "doc.text").where("NOT kept").select("_row")
    return numbered.join(dropped, "_row", "left_anti").select("doc.*")
