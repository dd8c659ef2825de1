"""Near-duplicate vectors through an inverted multi-index.

The two halves of every unit vector are quantised by codebooks of their own; the pairs of codewords
form a grid of cells.  Each vector visits the cells nearest to it, in the order of a lower bound on how
far away a vector in the cell must be, and is compared with all vectors there.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.graph import components
from rillflow.llm.vectors import matrix, usable_vectors
from rillflow.session import checkpoint_root, ship_package

COSINE = 0.9
CODEWORDS = 12       # per half
SAMPLE = 8_000       # vectors the codebooks are fitted on, at most
PROBES = 500         # vectors compared with all others at first to learn how far the search must go
MOST_PROBES = 32_000  # and at most, when few of them have links
LINKED = 300         # probes with links that it takes to search less far than the cosine allows
RECALL = 1.0         # share of the probes' links the search must reach
MARGIN = 1.3         # and how much further it goes
BLOCK = 1024         # vectors living in a cell, and vectors visiting it, that are compared at a time


def codebook(points: np.ndarray, words: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``points`` by k-means; the first ``words`` distinct points start it."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(words, len(centres))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def border_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each point and codeword, how far the point must at least move to be nearest to that codeword."""
    squares = (centres**2).sum(axis=1) - 2 * points @ centres.T
    nearest = np.argmin(squares, axis=1)
    gaps = np.sqrt(((centres[nearest][:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    lead = squares - np.take_along_axis(squares, nearest[:, None], axis=1)
    return lead / np.maximum(2 * gaps, 1e-12)


class MultiIndex:
    """Codebooks of both vector halves, and the cells they make."""

    def __init__(self, vectors: np.ndarray, words: int = CODEWORDS):
        self.half = vectors.shape[1] // 2
        self.books = [codebook(half, words) for half in self._halves(vectors)]

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, : self.half], vectors[:, self.half:]]

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """Lower bound on the distance from each vector to any vector of each cell."""
        first, second = (border_distances(h, b) for h, b in zip(self._halves(vectors), self.books, strict=True))
        return np.sqrt(first[:, :, None] ** 2 + second[:, None, :] ** 2).reshape(len(vectors), -1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        first, second = (np.argmin((b**2).sum(axis=1) - 2 * h @ b.T, axis=1)
                         for h, b in zip(self._halves(vectors), self.books, strict=True))
        return first * len(self.books[1]) + second

    def visits(self, vectors: np.ndarray, reach: float) -> list[np.ndarray]:
        """For each vector the cells whose bound is at most ``reach``, nearest first; its own is the first."""
        bounds = self.bounds(vectors)
        np.put_along_axis(bounds, self.cells(vectors)[:, None], -1.0, axis=1)
        order = np.argsort(bounds, axis=1, kind="stable")
        return [row[:n] for row, n in zip(order, (bounds <= reach).sum(axis=1), strict=True)]


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest  # so that neither huge nor tiny components spoil the squares
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _compare(size: int, cosine: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        units, home = _unit(matrix(table.column("vector").chunk(0), size)), table.column("home").to_numpy(zero_copy_only=False)
        homes, guests = np.flatnonzero(home), np.flatnonzero(~home)
        names, place = np.unique(ids, return_inverse=True)
        group, links, pairs = np.arange(len(names)), np.zeros(len(guests), np.int64), []
        for low in range(0, len(guests), 256):
            part = guests[low: low + 256]
            near = (units[part] @ units[homes].T >= cosine) & (ids[part][:, None] != ids[homes][None, :])
            links[low: low + 256] = near @ copies[homes]
            for i in np.flatnonzero(near.any(axis=1)):
                own, others = place[part[i]], place[homes[near[i]]]
                for other in others[np.unique(group[others], return_index=True)[1]]:
                    if group[other] != group[own]:
                        pairs.append((names[own], names[other]))
                        group[group == group[other]] = group[own]
        found = len(guests) + len(pairs)
        return pa.table({"id": pa.array([*ids[guests], *(p[0] for p in pairs)], pa.int64()),
                         "links": pa.array([*links, *[0] * len(pairs)], pa.int64()),
                         "other": pa.array([None] * (found - len(pairs)) + [p[1] for p in pairs], pa.int64())})
    return run


def search_reach(distinct: DataFrame, index: MultiIndex, size: int, cosine: float, recall: float) -> float:
    """How far vectors must look for others so that ``recall`` of the links of sampled vectors are found.

    Sampled vectors are compared with all others, more and more of them until enough have links.  If
    too few do, and there are more vectors than were sampled, it is the full distance that ``cosine`` allows.
    """
    full = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    steps, linked, done, asked = np.zeros(101, np.int64), 0, 0, PROBES
    while True:
        sample = distinct.orderBy(F.xxhash64("id"), "id", "k1").limit(asked).select("vector").toArrow().column("vector")
        probes = _unit(matrix(sample.combine_chunks(), size)[done:]) if len(sample) > done else np.zeros((0, size))

        def probe(batches, probes=probes):
            bounds = index.bounds(probes)
            rows = max(1, 4_000_000 // len(probes))
            for batch in batches:
                units = _unit(matrix(batch.column("vector"), size))
                for low in range(0, len(units), rows):
                    part = units[low: low + rows]
                    cosines = probes @ part.T
                    who, other = np.nonzero(cosines >= cosine)
                    apart = cosines[who, other] < 1 - 1e-12
                    who, other = who[apart], other[apart]
                    needed = np.minimum(np.ceil(bounds[who, index.cells(part)[other]] / full * 100), 100).astype(np.int64)
                    keys, counts = np.unique(who * 101 + needed, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"probe": pa.array(keys // 101, pa.int64()),
                                                      "step": pa.array(keys % 101, pa.int64()), "n": pa.array(counts, pa.int64())})

        if len(probes):
            found = distinct.select("vector").mapInArrow(probe, "probe long, step long, n long").groupBy(
                "probe", "step").agg(F.sum("n").alias("n")).toPandas()
            np.add.at(steps, found["step"].to_numpy(np.int64), found["n"].to_numpy(np.int64))
            linked += found["probe"].nunique()
        if linked >= LINKED or len(sample) < asked:
            return full * min(1, (np.argmax(steps.cumsum() >= recall * steps.sum()) + 1) * MARGIN / 100)
        if asked >= MOST_PROBES:
            return full
        done, asked = asked, min(4 * asked, MOST_PROBES)


def comparisons(placed: DataFrame, block: int = BLOCK) -> DataFrame:
    """The vectors of every group ``(cell, row, column)`` to compare: ``home`` ones live in the cell, others visit it.

    ``placed`` has the ``cells`` each vector visits, its own first.  Residents are cut into rows and visitors
    into columns of about ``block`` vectors, so no group grows with the table.
    """
    visits = placed.select("id", "copies", "vector", F.posexplode("cells").alias("nth", "cell"))
    cells = visits.groupBy("cell").agg(F.ceil(F.count_if(F.col("nth") == 0) / block).cast("int").alias("rows"),
                                       F.ceil(F.count("*") / block).cast("int").alias("columns")).where("rows > 0")
    homes = placed.select("id", "copies", "vector", F.col("cells")[0].alias("cell"), F.lit(True).alias("home"))
    guests = visits.select("id", "copies", "vector", "cell", F.lit(False).alias("home"))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("home"), F.col("rows")).otherwise(F.col("columns"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("home"), F.col("columns")).otherwise(F.col("rows")) - 1)
    return (homes.union(guests).join(F.broadcast(cells), "cell")  # the grid has at most codewords squared cells
                 .withColumn("own", own).withColumn("other", F.explode(others))
                 .withColumn("row", F.when(F.col("home"), F.col("own")).otherwise(F.col("other")))
                 .withColumn("column", F.when(F.col("home"), F.col("other")).otherwise(F.col("own")))
                 .select("cell", "row", "column", "id", "copies", "vector", "home"))


def link_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                 codewords: int = CODEWORDS, recall: float = RECALL) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row: vectors with a cosine of at least ``cosine`` link.

    ``n_links`` counts the other rows linked directly and ``component_id`` is the smallest id reachable;
    ``kept`` marks the row with that id.  No link is below ``cosine``.  How far a vector looks for others is
    set so that ``recall`` of the links of a sample, found by comparing it with all rows, is reached; if
    too few of the sample have links, the distance that ``cosine`` allows is searched in full.

    Vectors that are null, empty or zero, that hold null or non-finite components, or whose length is not
    the most common one, link with nothing.  Equal vectors are compared once.  A repeated row counts as
    another copy and is returned again.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    usable = usable_vectors(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    distinct = (usable.withColumns({"k1": F.xxhash64("vector"), "k2": F.xxhash64("vector", F.lit(1))})
                      .groupBy("k1", "k2").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                               F.first("vector").alias("vector")).checkpoint())
    every = vectors.select(F.col(id_col), F.xxhash64(F.col(vector_col).cast("array<double>")).alias("k1"),
                           F.xxhash64(F.col(vector_col).cast("array<double>"), F.lit(1)).alias("k2"))
    common = distinct.groupBy(F.size("vector").alias("size")).agg(F.sum("copies").alias("n")).orderBy(
        F.desc("n"), "size").first()
    if common is None:
        return every.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).cast("long").alias("component_id"),
                            F.lit(True).alias("kept"))
    size = common["size"]
    distinct = distinct.where(F.size("vector") == size)
    sample = _unit(np.array([r.vector for r in distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]))
    index = MultiIndex(sample, codewords)
    reach = search_reach(distinct, index, size, cosine, recall)

    def visit(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                cells = index.visits(_unit(matrix(part.column("vector"), size)), reach)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells, pa.list_(pa.int64()))],
                                                 names=["id", "copies", "vector", "cells"])

    placed = distinct.select("id", "copies", "vector").mapInArrow(
        visit, "id long, copies long, vector array<double>, cells array<long>").checkpoint()
    found = comparisons(placed).groupBy("cell", "row", "column") \
                               .applyInArrow(_compare(size, cosine), "id long, links long, other long").checkpoint()
    classes = components(found.where("other IS NOT NULL"), "id", "other")
    counted = (found.groupBy("id").agg(F.sum("links").alias("links"))
                    .join(distinct.select("id", "k1", "k2", "copies"), "id")
                    .join(classes.withColumnRenamed("node", "id"), "id", "left")
                    .select("k1", "k2", (F.col("links") + F.col("copies") - 1).alias("links"),
                            F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", F.col(id_col).cast("long"))
    return every.join(counted, ["k1", "k2"], "left").select(
        id_col, F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        (component == F.col(id_col)).alias("kept"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and whether to keep it, for every embedding."""
    return link_vectors(spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet")))
