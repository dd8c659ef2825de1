"""Deal documents to shards so that bytes, tokens and rows are balanced together.

Equal texts form a group, and a group is a vector of three loads.  Groups are placed from the largest
down, each where the dot product of its loads with what the shards can still take is highest.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.session import run_folder

LOADS = ["size", "tokens", "rows"]
WEIGHTS = [16, 1, 1]  # bytes decide unless shards are about even in them
CELLS = 4096         # groups that are small against the whole are dealt to so many cells by hash, and placed as cells
SLOT_ROWS = 50_000   # rows numbered by one task


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``loads``, by the weighted dot product of its loads with the residual capacities."""
    loads = loads / np.maximum(loads.sum(axis=0), 1e-300) * shards  # a shard's fair share is 1 in every load
    left, out = np.ones((shards, loads.shape[1])), np.zeros(len(loads), np.int64)
    for i in np.argsort(-loads.max(axis=1), kind="stable"):
        out[i] = np.argmax((left * WEIGHTS) @ loads[i])
        left[out[i]] -= loads[i]
    return out


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's bytes plus 1, so null and empty texts weigh something; tokens are counted as
    spaces plus 1.  Equal texts share a shard, unless together they exceed a shard's fair share in some
    load: such a group is split by id into parts of at most an eighth of it.  ``slot`` numbers the rows of
    a shard from 0 in an order fixed by their ids.  Other columns are ignored.

    Groups above a 4096th of all load are placed one by one; there are at most 12,288 of them however
    large the input is.  The others are placed by the cell.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "sharding")
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaces = F.length(text) - F.length(F.translate(text, " ", ""))
    (docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                 (spaces + 1).cast("long").alias("tokens"), F.crc32(text.cast("binary")).alias("text_crc32"),
                 F.xxhash64(text).alias("k1"), F.xxhash64(text, F.lit(1)).alias("k2"))
         .write.parquet(os.path.join(folder, "sizes")))
    sizes = spark.read.parquet(os.path.join(folder, "sizes"))
    totals = sizes.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    totals = [max(t or 0, 1) for t in totals]

    groups = sizes.groupBy("k1", "k2").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                           F.count("*").alias("rows"))
    share = F.greatest(*[F.col(c) / t for c, t in zip(LOADS, totals, strict=True)])
    cell = F.pmod("k1", F.lit(CELLS))
    large = groups.where(share > 1 / CELLS).withColumn(
        "parts", F.when(share * shards > 1, F.ceil(share * shards * 8)).otherwise(1).cast("int")).toPandas()
    small = (groups.where(share <= 1 / CELLS).groupBy(cell.alias("cell"))
                   .agg(*[F.sum(c).alias(c) for c in LOADS]).toPandas())

    large = large.sort_values(["k1", "k2"]).reset_index(drop=True)
    pieces = large.loc[large.index.repeat(large["parts"])].reset_index(drop=True)
    pieces["part"] = pieces.groupby(["k1", "k2"]).cumcount()
    small = small.sort_values("cell")
    placed = place(np.concatenate([pieces[LOADS].to_numpy(float) / pieces[["parts"]].to_numpy(float),
                                   small[LOADS].to_numpy(float)]), shards).tolist()
    groups_at = spark.createDataFrame(
        list(zip(*(pieces[c].tolist() for c in ("k1", "k2", "parts", "part")), placed[: len(pieces)], strict=True)),
        "k1 long, k2 long, parts int, part int, large_shard int").groupBy("k1", "k2").agg(
        F.first("parts").alias("parts"), F.map_from_entries(F.collect_list(F.struct("part", "large_shard"))).alias("places"))
    cells_at = spark.createDataFrame(list(zip(small["cell"].tolist(), placed[len(pieces):], strict=True)),
                                     "cell long, cell_shard int")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = (sizes.withColumn("cell", cell).join(F.broadcast(groups_at), ["k1", "k2"], "left")
                  .join(F.broadcast(cells_at), "cell", "left")
                  .withColumn("shard", F.coalesce(F.try_element_at("places", part), "cell_shard")))

    runs = max(1, totals[2] // (SLOT_ROWS * shards))
    dealt = dealt.withColumn("run", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(runs)))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    starts = dealt.groupBy("shard", "run").agg(F.count("*").alias("n")).select(
        "shard", "run", F.coalesce(before, F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "text_crc32"))
    return (dealt.withColumn("number", number).join(starts, ["shard", "run"])
                 .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                         (F.col("start") + F.col("number") - 1).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to eight shards of near-equal bytes."""
    return assign_shards(spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
