"""Fill-in-the-middle training texts: a document cut into prefix, middle and suffix and put in another order.

Cuts fall between lines.  A text's bytes are taken in blocks of fixed size, and a Fenwick tree over the
blocks counts their line ends and characters.  A descent through the tree finds the block that holds a
given line end and the characters before it; only that block is then searched.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.shingles import text_buffers
from rillflow.session import ship_package

SEED = 7
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SUFFIX_FIRST = 50    # percent of the transformed texts that start with their suffix
BLOCK = 4096         # bytes


class LineTree:
    """Lines and characters of a text in UTF-8, counted in a Fenwick tree over fixed blocks of bytes.

    A line ends after each line feed; what follows the last one, if anything, is a line too.
    """

    def __init__(self, text: np.ndarray, block: int = BLOCK):
        self.text, self.block = text, block
        edges = np.arange(0, len(text), block)
        marks = (text == 10, (text & 0xC0) != 0x80)  # line feeds; first bytes of characters
        self.tree = np.zeros((2, len(edges) + 1), np.int64)
        if len(edges):
            self.tree[:, 1:] = [np.add.reduceat(mark, edges, dtype=np.int64) for mark in marks]
        self.ends, self.characters = self.tree.sum(axis=1).tolist()
        self.lines = self.ends + bool(len(text) and text[-1] != 10)
        step = 1
        while 2 * step <= len(edges):
            upper = self.tree[:, 2 * step:: 2 * step]
            upper += self.tree[:, step:: 2 * step][:, : upper.shape[1]]
            step *= 2
        self.top = step

    def characters_before(self, line: int) -> int:
        """Characters in the first ``line`` lines."""
        if not line:
            return 0
        if line > self.ends:
            return self.characters
        at, characters, step = 0, 0, self.top
        while step:
            if at + step < self.tree.shape[1] and self.tree[0, at + step] < line:
                at += step
                line -= int(self.tree[0, at])
                characters += int(self.tree[1, at])
            step >>= 1
        block = self.text[at * self.block: (at + 1) * self.block]
        head = block[: np.flatnonzero(block == 10)[line - 1] + 1]
        return characters + int(np.count_nonzero((head & 0xC0) != 0x80))


def line_cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """For each text its lines n, and the characters before and between lines ``first`` and ``second`` modulo n + 1."""
    raw, offsets = text_buffers(texts)
    out = np.zeros((3, len(texts)), np.int64)
    draws = zip(first.to_pylist(), second.to_pylist(), strict=True)
    for i, (start, end, (a, b)) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), draws, strict=True)):
        tree = LineTree(raw[start:end])
        low, high = sorted((a % (tree.lines + 1), b % (tree.lines + 1)))
        before = tree.characters_before(low)
        out[:, i] = tree.lines, before, tree.characters_before(high) - before
    return pa.StructArray.from_arrays([pa.array(x) for x in out], names=["lines", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   percent: int = 100, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` with each whole text rearranged for fill-in-the-middle training.

    Adds ``lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, replacing columns of those
    names.  ``output`` is ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or ``<S>suffix<P>prefix<M>middle``
    (form ``spm``, ``suffix_first`` percent of them).  Empty texts, texts that hold a marker and all but
    ``percent`` percent of the others stay as they are (form ``plain``, no cuts); null texts are empty.
    Seed and id decide alone, so rows that share an id and text get equal results; a null id counts as
    an empty one.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draws[2] % 100 >= percent), "plain")
             .when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))
    cut = F.arrow_udf(line_cuts, "lines long, prefix_chars long, middle_chars long")(text, draws[0], draws[1])
    added = ("lines", "form", "prefix_chars", "middle_chars", "output")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    before, between = F.col("_cut.prefix_chars").cast("int"), F.col("_cut.middle_chars").cast("int")
    prefix, middle = F.substring(F.col("_text"), F.lit(1), before), F.substring(F.col("_text"), before + 1, between)
    suffix = F.substring(F.col("_text"), before + between + 1, F.length("_text"))
    moved = F.col("form") != "plain"
    output = (F.when(~moved, F.col("_text"))
               .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
               .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    return docs.select(*kept, text.alias("_text"), form.alias("form"), cut.alias("_cut")).select(
        *kept, F.col("_cut.lines").alias("lines"), "form", F.when(moved, F.col("_cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("_cut.middle_chars")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    head, middle = F.split_part(output, F.lit(MIDDLE), F.lit(1)), F.split_part(output, F.lit(MIDDLE), F.lit(2))
    second = F.when(form == "psm", SUFFIX).otherwise(PREFIX)
    one, two = F.substring(F.split_part(head, second, F.lit(1)), F.lit(4), F.length(head)), F.split_part(head, second, F.lit(2))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, two))
             .otherwise(F.concat(two, middle, one)))


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged, with digests of the result and of the text rebuilt from it alone."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
