"""Token files: the ids of a run of documents as one wavelet matrix per file.

A wavelet matrix keeps one bit of every id per level, with the ids of each level regrouped by the bit
before.  From the bit-planes alone a reader gets any token, counts a token up to any position and
finds its n-th occurrence, in one step per level, without unpacking the file.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.bpe import byte_letters, read_tokenizer
from rillflow.llm.shingles import text_slices
from rillflow.llm.token_cache import WordCache, packed
from rillflow.session import run_folder, ship_package

END_ID = 0
FILE_TOKENS = 2_000_000      # a file is closed once it holds so many ids
_BLOCK = 512                 # bits per entry of a rank directory
_STEP = 1 << 15              # ids of a level that are put back at a time
_RUN = 100                   # new words that the tokenizer gets as one text


class WaveletMatrix:
    """A sequence of non-negative ids with access, rank and select on its packed bit-planes."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length, self.planes = length, planes  # the highest bit first, 8 bits a byte
        self.ones = [np.append(0, np.cumsum(np.bitwise_count(np.pad(p, (0, -len(p) % (_BLOCK // 8))))
                                            .reshape(-1, _BLOCK // 8).sum(axis=1, dtype=np.int64))) for p in planes]
        self.zeros = [length - int(ones[-1]) for ones in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(int(ids.max()).bit_length(), 1) if len(ids) else 1
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)  # half the bytes to move
        planes = []
        for level in reversed(range(levels)):
            bits = (ids & ids.dtype.type(1 << level)) != 0
            planes.append(np.packbits(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        return b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, length: int, data: bytes) -> WaveletMatrix:
        raw = np.frombuffer(data, np.uint8)
        return cls(length, list(raw.reshape(-1, (length + 7) // 8)) if length else [raw])

    def _rank1(self, level: int, at: int) -> int:
        """Set bits before position ``at`` of a level."""
        block, rest = divmod(at, _BLOCK)
        tail = self.planes[level][block * (_BLOCK // 8): block * (_BLOCK // 8) + (rest + 7) // 8]
        return int(self.ones[level][block]) + int(np.unpackbits(tail)[:rest].sum())

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[at >> 3]) >> (7 - (at & 7)) & 1, self._rank1(level, at)
            value, at = value << 1 | bit, self.zeros[level] + ones if bit else at - ones
        return value

    def _path(self, token: int, at: int) -> tuple[int, int, list[int]]:
        """Where ``token`` ends up on the last level, for positions before ``at``, and the group starts on the way."""
        start, starts = 0, []
        for level in range(len(self.planes)):
            starts.append(start)
            low, high = self._rank1(level, start), self._rank1(level, at)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, at = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, at = start - low, at - high
        return start, at, starts

    def rank(self, token: int, at: int) -> int:
        """Occurrences of ``token`` before position ``at``."""
        if token >> len(self.planes) or not self.length:
            return 0
        start, end, _ = self._path(token, at)
        return end - start

    def select(self, token: int, n: int) -> int:
        """Position of the ``n``-th occurrence of ``token``, from 0; -1 if there are fewer."""
        if n >= self.rank(token, self.length):
            return -1
        at = self._path(token, self.length)[0] + n
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            wanted = at - self.zeros[level] if bit else at  # the bit's occurrences before it on this level
            low, high = 0, self.length
            while high - low > 1:
                middle = (low + high) // 2
                ones = self._rank1(level, middle)
                low, high = (middle, high) if (ones if bit else middle - ones) <= wanted else (low, middle)
            at = low
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.length, kind)
        for level in reversed(range(len(self.planes))):
            out[self.zeros[level]:] |= kind(1 << (len(self.planes) - 1 - level))
            before, out = out, np.empty_like(out)
            bits = np.unpackbits(self.planes[level], count=self.length).view(bool)
            low, high = 0, self.zeros[level]
            for start in range(0, self.length, _STEP):  # positions of a short stretch are faster than a mask
                unset, both = np.flatnonzero(~bits[start: start + _STEP]), out[start: start + _STEP]
                both[unset] = before[low: low + len(unset)]
                low += len(unset)
                ones = np.flatnonzero(bits[start: start + _STEP])
                both[ones] = before[high: high + len(ones)]
                high += len(ones)
        return out


def _word_encoder(library):
    """Encoder of many strings, which joins words into long texts: a call costs more than a word.

    Words are joined by line feeds, which are tokens of their own between visible characters.
    """
    feed = library.token_to_id(byte_letters()[ord("\n")])

    def encode(texts: list[str]) -> list[bytes]:
        words, others, out = [], [], [b""] * len(texts)
        for i, text in enumerate(texts):
            (words if text[:1] == " " and text[1:].isalpha() or text.split() == [text[text[:1] == " ":]] else others).append(i)
        runs = [words[i: i + _RUN] for i in range(0, len(words), _RUN)]
        for i, found in zip(others, library.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)):
            out[i] = packed(found.ids)
        joined = ["\n".join([texts[i] for i in run]) for run in runs]
        for run, found in zip(runs, library.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            feeds, data = (np.flatnonzero(ids == feed) * 4).tolist(), ids.tobytes()
            for i, start, end in zip(run, [0, *(at + 4 for at in feeds)], [*feeds, len(data)], strict=True):
                out[i] = data[start:end]
        return out
    return encode


@functools.lru_cache(2)
def _word_cache(tokenizer: str) -> WordCache:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    library = Tokenizer.from_str(tokenizer)
    library.no_truncation()
    library.no_padding()
    return WordCache(_word_encoder(library), tuple(t.content for t in library.get_added_tokens_decoder().values()), 1_000_000)


def _packed(doc_ids: list[int], encoded: list[np.ndarray], sizes: list[np.ndarray], number: int) -> pa.RecordBatch:
    ids, ends = np.concatenate(encoded), np.cumsum(np.concatenate(sizes))
    return pa.RecordBatch.from_pydict({
        "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "number": pa.array([number], pa.int32()),
        "n_tokens": pa.array([len(ids)], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "ends": pa.array([ends], pa.list_(pa.int64())), "planes": pa.array([WaveletMatrix.build(ids).to_bytes()])})


FILE_COLUMNS = "part int, number int, n_tokens long, doc_ids array<long>, ends array<long>, planes binary"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, file_tokens: int = FILE_TOKENS) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, into new Parquet files under ``folder``.

    Documents go in ascending order of their id, which orders files by ``(part, number)``.  A file has one
    row: the packed bit-planes, the documents and where each ends.  Null and empty texts hold only the
    end id.  Other columns are ignored; an empty table leaves files without rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def run(batches):
        from rillflow.llm import token_files  # the imported module keeps its words from task to task

        cache = token_files._word_cache(shared.value)
        doc_ids, encoded, sizes, number = [], [], [], 0
        for batch in batches:
            for start, part in text_slices(batch.column("text"), 8 << 20):
                found = cache.ids(part)
                edges = found.offsets.to_numpy()
                doc_ids += batch.column("id").slice(start, len(part)).to_pylist()
                encoded.append(np.insert(found.values.to_numpy().view(np.uint32), edges[1:], end_id))
                sizes.append(np.diff(edges) + 1)
                if sum(map(len, encoded)) >= file_tokens:
                    yield _packed(doc_ids, encoded, sizes, number)
                    doc_ids, encoded, sizes, number = [], [], [], number + 1
        if doc_ids:
            yield _packed(doc_ids, encoded, sizes, number)

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                   .repartitionByRange("id").sortWithinPartitions("id"))
    (ordered.mapInArrow(run, FILE_COLUMNS).write.option("maxRecordsPerFile", 1).option("compression", "zstd")
            .parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files: ``start`` counts all ids before it.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    ship_package(spark)
    files = spark.read.schema(FILE_COLUMNS).parquet(folder)
    sizes = files.select("part", "number", "n_tokens")
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", before.alias("part_start"))
    inside = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")
                                               .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "number", (F.col("part_start") + F.col("inside")).alias("start"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data = WaveletMatrix.from_bytes(row["n_tokens"], row["planes"]).ids().astype("<u4").tobytes()
                ends = np.array(row["ends"])
                begins = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(begins + row["start"]),
                    "n_tokens": pa.array(ends - begins),
                    "ids": pa.array([data[a * 4: b * 4] for a, b in zip(begins, ends, strict=True)], pa.binary())})

    return (files.join(starts, ["part", "number"])
                 .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files; return position, length and checksum of each as read back."""
    folder = os.path.join(run_folder(spark, "token-files"), "tokens")
    write_token_files(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")), folder, read_tokenizer())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens",
                                                  F.crc32("ids").alias("ids_crc32"))
