"""Exact search for the vectors with the highest inner product, with a table of pivot distances.

Distances from every vector to a few pivots are computed once per block.  By the triangle inequality
each pivot bounds the distance between a query and a candidate from below, so their inner product from
above.  Candidates are scored in order of their bound until no bound reaches the k-th best score.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.vectors import matrix, usable_vectors
from rillflow.session import ship_package

PIVOTS = 32
QUERY_BLOCK, ROW_BLOCK = 1024, 4096
TASK_ROWS = 8192     # about so many rows are searched for one block of queries by a task
_STEP = 128          # candidates scored between two looks at the bound


def pivot_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance from every row to every pivot."""
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def top_products(query: np.ndarray, query_table: np.ndarray, rows: np.ndarray, table: np.ndarray, ids: np.ndarray,
                 own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` rows with the highest inner product with ``query``, ties to smaller ids.

    ``query_table`` and ``table`` hold the distances to the pivots; the row with id ``own`` is left out.
    Components are whole numbers, so scores are exact.
    """
    nearest = np.abs(table - query_table).max(axis=1)
    bounds = (query @ query + (rows**2).sum(axis=1) - nearest**2) / 2
    bounds += 1e-6 * (1 + np.abs(bounds))  # rounding of the square roots
    order = np.argsort(-bounds)
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    for low in range(0, len(order), _STEP):
        if len(best) == k and bounds[order[low]] < best[-1]:
            break
        at = order[low: low + _STEP]
        at = at[ids[at] != own]
        best_ids, best = np.append(best_ids, ids[at]), np.append(best, rows[at] @ query)
        keep = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[keep], best[keep]
    return best_ids, best


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, pivots: int = PIVOTS,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` rows with the highest inner product.

    Components become ``floor(scale * x)`` first, so scores are whole numbers.  Equal scores rank by
    smaller id.  A query never finds rows with its own id; with fewer than ``k`` others it finds all.
    Null vectors, those with null or non-finite components, and those whose length differs from the
    most common one take no part.  Every query is compared with every row, block by block.
    """
    ship_package(vectors.sparkSession)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = usable_vectors(vectors, id_col, vector_col).withColumn("vector", whole)
    asked = usable_vectors(queries, id_col, vector_col).withColumn("vector", whole)
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = common["size"]
    rows, asked = (x.where(F.size("vector") == size) for x in (rows, asked))
    chosen = np.array([r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()])

    parts = F.sequence(F.lit(0), F.lit(common["count"] // TASK_ROWS))
    n_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    blocks = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("queries")).withColumn("part", F.explode(parts))

    def pack(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, ROW_BLOCK):
                part = batch.slice(low, ROW_BLOCK)
                values = matrix(part.column("vector"), size)
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([part.column("id").to_numpy()], pa.list_(pa.int64())),
                    "vectors": pa.array([values.tobytes()]), "table": pa.array([pivot_distances(values, chosen).tobytes()])})

    def search(batches):
        for batch in batches:
            for ids, vectors_, table, asked_ in zip(*(batch.column(c) for c in ("ids", "vectors", "table", "queries")),
                                                    strict=True):
                ids = ids.values.to_numpy()
                values = np.frombuffer(vectors_.as_py()).reshape(len(ids), size)
                distances = np.frombuffer(table.as_py()).reshape(len(ids), -1)
                query_ids = asked_.values.field("id").to_numpy()
                query_rows = matrix(asked_.values.field("vector"), size)
                found = [top_products(q, t, values, distances, ids, own, k)
                         for q, t, own in zip(query_rows, pivot_distances(query_rows, chosen), query_ids, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "query_id": pa.array(np.repeat(query_ids, [len(f[0]) for f in found])),
                    "vec_id": pa.array(np.concatenate([f[0] for f in found])),
                    "score": pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))})

    part = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(common["count"] // TASK_ROWS + 1)).cast("int")
    packed = rows.mapInArrow(pack, "ids array<long>, vectors binary, table binary").withColumn("part", part).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    best = packed.join(blocks, ["block", "part"]).drop("block", "part").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"))
