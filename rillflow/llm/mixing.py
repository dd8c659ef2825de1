"""Mix sources to target weights by Poisson replication.

A source with n documents, target weight w (as a share of all weights) and a mixture of T documents
has the repetition rate w * T / n.  Every document draws its number of copies from the Poisson
distribution with that mean, by inverting the distribution at a number hashed from the seed and the
document's id, so a run repeated anywhere gives the same mixture.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import checkpoint_root

SEED = 20240
EXPONENT = 0.5       # default weight of a source: its document count to this power
BROADCAST_SOURCES = 100_000   # up to so many sources, their rates are sent to every task; more are joined by shuffle
_PIECE = 16.0        # rates above this are drawn as sums of draws with at most this mean


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 16) * F.lit(2.0**-48)


def poisson_count(rate: Column, *key: Column) -> Column:
    """A Poisson-distributed count with mean ``rate``, fixed by the values of ``key``.

    The count is the number of steps of the cumulative distribution that lie at or below a hashed
    uniform number.  With a mean of at most 16 no uniform of 48 bits is above the 96th step, so the
    inversion is exact.  Larger means are split into equal pieces with a draw each.  A null, negative
    or zero rate gives 0.
    """
    pieces = F.greatest(F.ceil(rate / _PIECE), F.lit(1)).cast("int")
    mean = rate / pieces

    def draw(piece: Column) -> Column:
        u = _uniform(*key, piece)
        start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(96)), start,
            lambda s, k: F.when(s["below"] > u, s).otherwise(F.struct(
                (s["p"] * mean / k).alias("p"), (s["below"] + s["p"] * mean / k).alias("below"),
                k.cast("int").alias("n"))),
            lambda s: s["n"])

    total = F.aggregate(F.sequence(F.lit(1), pieces), F.lit(0), lambda n, piece: n + draw(piece))
    return F.when(rate > 0, total).otherwise(F.lit(0))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, size: float | None = None,
                     source_col: str = "source", exponent: float = EXPONENT) -> DataFrame:
    """``(source, documents, rate)``: mean copies per document that give each source its target weight.

    ``weights`` are relative; a source they don't name gets none.  Without them a source weighs its
    document count to the power ``exponent``, which lifts small sources.  ``size`` is the expected
    number of rows of the mixture, by default that of ``docs``.  Null sources count as one source.
    """
    checkpoint_root(docs.sparkSession)
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("documents"))
    if weights is None:
        weight = F.pow("documents", F.lit(exponent))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]
        weight = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("source")), F.lit(0.0))
    weighted = counts.withColumn("weight", weight).checkpoint()
    all_weights, all_documents = weighted.agg(F.sum("weight"), F.sum("documents")).first()
    size = float(all_documents or 0) if size is None else float(size)
    rate = F.col("weight") / F.lit(all_weights or 1.0) * F.lit(size) / F.col("documents")
    return weighted.select("source", "documents", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float | None = None,
                id_col: str = "doc_id", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """``docs`` replicated to the target weights and shuffled as a whole.

    Adds ``copy`` (from 0) and ``mix_order`` (a hash that deals rows to partitions and sorts them
    there), replacing columns of those names.  A document may get no copy.  Rows that
    share an id get the same number of copies.  Texts are never read, so null, empty and very long
    ones are treated alike; an empty table gives an empty mixture.
    """
    docs = docs.drop("copy", "mix_order")
    rates = repetition_rates(docs, weights, size, source_col).select(
        F.col("source").alias("_mix_source"), F.col("rate").alias("_mix_rate"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    copies = poisson_count(F.col("_mix_rate"), F.lit(seed), F.col(id_col))
    replicated = (docs.join(rates, F.col(source_col).eqNullSafe(F.col("_mix_source")))
                      .withColumn("_mix_copies", copies).where("_mix_copies > 0")
                      .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_mix_copies") - 1)))
                      .drop("_mix_source", "_mix_rate", "_mix_copies"))
    order = F.xxhash64(F.lit(seed), F.lit("order"), F.col(id_col), F.col("copy"))
    return replicated.withColumn("mix_order", order).repartition("mix_order").sortWithinPartitions("mix_order")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that each source weighs the square root of its size."""
    return mix_sources(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
