"""Quality scores of texts by nearest-neighbour voting in a latent-semantic space.

Texts become vectors of term weights (terms are words, hashed to a fixed number, triples of character
classes and new or repeated words), which a truncated singular value decomposition reduces to a few latent dimensions.  A
bounded sample of labelled texts, so reduced, is shipped to every task; each text is compared with
all of them, and the labels of the nearest are averaged by similarity.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.shingles import text_buffers, text_slices, word_hashes
from rillflow.session import ship_package

SAMPLE = 2000        # labelled texts per label, at most, that the model is fitted on
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 8        # power of the cosine similarity that weighs a neighbour's vote

# Classes of bytes: white space, line end, lower case, upper case, digits, sentence marks, quotes and
# brackets, bytes of non-ASCII letters, and the remaining symbols in three groups.
_GROUPS = [" \t", "\n\r", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?-", "'\"()",
           "", "!", "|/\\<>[]{}=_~^`", "#$%&*+@"]
_CLASS = np.full(256, 7, np.int64)
for _number, _characters in enumerate(_GROUPS):
    _CLASS[list(_characters.encode())] = _number
_N = len(_GROUPS)
WORDS = 512          # terms that words are hashed to
TERMS = _N**3 + WORDS + 3
TEXTS = 1024         # texts whose terms are counted at a time


def term_counts(texts: pa.Array) -> np.ndarray:
    """Occurrences of every term in every text: class triples, words, then stuttered, repeated and new words."""
    raw, offsets = text_buffers(texts)
    counts = np.zeros((len(texts), TERMS), np.float32)
    if len(raw) >= 3:
        classes = _CLASS[raw]
        triples = (classes[:-2] * _N + classes[1:-1]) * _N + classes[2:]
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        same = owner[:-2] == owner[2:]
        counts[:, : _N**3] = np.bincount(owner[:-2][same] * _N**3 + triples[same],
                                         minlength=len(texts) * _N**3).reshape(len(texts), -1)
    words, owner = word_hashes(texts)
    counts[:, _N**3: -3] = np.bincount(owner * WORDS + (words % np.uint64(WORDS)).astype(np.int64),
                                       minlength=len(texts) * WORDS).reshape(len(texts), -1)
    distinct = np.unique((owner.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    new = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=len(texts))
    counts[:, -1] = new
    stutter = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    counts[:, -3] = np.bincount(owner[1:][stutter], minlength=len(texts))
    counts[:, -2] = np.bincount(owner, minlength=len(texts)) - new
    return counts


def term_shares(texts: pa.Array) -> np.ndarray:
    """Square root of the share that each term has in its text."""
    counts = term_counts(texts)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


class VotingModel:
    """Latent vectors of labelled texts and the projection that makes such vectors of new texts.

    ``shares`` holds the :func:`term_shares` of the labelled texts, ``labels`` their labels (0 or 1).
    """

    def __init__(self, shares: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS,
                 neighbours: int = NEIGHBOURS, sharpness: float = SHARPNESS):
        self.neighbours, self.sharpness = neighbours, sharpness
        self.labels = np.asarray(labels, np.float32)
        self.rarity = np.log((1 + len(shares)) / (1 + np.count_nonzero(shares, axis=0))).astype(np.float32) + 1
        weights = self._weights(shares)
        vectors = np.linalg.eigh(weights.T @ weights)[1]
        self.projection = np.ascontiguousarray(vectors[:, ::-1][:, :dimensions]).astype(np.float32)
        self.vectors = self._latent(weights)

    def _weights(self, shares: np.ndarray) -> np.ndarray:
        weights = shares * self.rarity
        weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)
        return weights

    def _latent(self, weights: np.ndarray) -> np.ndarray:
        latent = weights @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, texts: pa.Array, block: int = 512) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, from 0 to 1; 0 for texts without content."""
        out = np.zeros(len(texts))
        if not len(self.labels):
            return out
        k = min(self.neighbours, len(self.labels))
        for start, part in text_slices(texts, max_texts=TEXTS):
            latent = self._latent(self._weights(term_shares(part)))
            for low in range(0, len(part), block):
                cosines = latent[low: low + block] @ self.vectors.T
                nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
                votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** self.sharpness
                total = votes.sum(axis=1)
                out[start + low: start + low + len(cosines)] = np.where(
                    total > 0, (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-30), 0)
        return np.clip(out, 0, 1)


def _count_terms(batches):
    for batch in batches:
        for start, part in text_slices(batch.column("text"), max_texts=TEXTS):
            rows = [row.tobytes() for row in term_shares(part).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("label").slice(start, len(part))],
                                             names=["shares", "label"])


def fit_voting_model(texts: DataFrame, labels: DataFrame, per_label: int = SAMPLE) -> VotingModel:
    """Fit on the ``texts`` (id, text) of at most ``per_label`` ids of each label, chosen by hash, of ``labels`` (id, label).

    Term vectors are counted on the executors; the driver gets the sample's vectors only.  Labels other
    than 0 and 1 and ids with a null text or none are left out.  Without examples, every text scores 0.
    """
    keys = [labels.where(F.col("label") == value).select("id", F.col("label").cast("int")).distinct()
                  .orderBy(F.xxhash64("id"), "id").limit(per_label) for value in (0, 1)]
    sample = texts.where("text IS NOT NULL").join(F.broadcast(keys[0].union(keys[1])), "id")
    rows = sample.select("text", "label").mapInArrow(_count_terms, "shares binary, label int").toArrow()
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float16).reshape(-1, TERMS)
    order = np.lexsort((*shares[:, :: TERMS // 8].T, rows["label"].to_numpy()))
    return VotingModel(shares[order], rows["label"].to_numpy()[order])


def text_score(text: Column, model: VotingModel) -> Column:
    """A number from 0 to 1, higher for texts that resemble those of label 1; null, empty and blank texts score 0."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))
    return F.arrow_udf(run, "double")(text)


def score_texts(docs: DataFrame, model: VotingModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` as :func:`text_score` gives it.

    The whole of every text counts; no other column is read.  A column ``score`` that is already there
    is replaced.
    """
    return docs.withColumn("score", text_score(F.col(text_col), model))


def _model_from(docs: DataFrame, labels: DataFrame) -> VotingModel:
    """Model from the quality labels whose id's checksum leaves them outside the held-out third."""
    ship_package(docs.sparkSession)
    train = labels.where(~held_out("doc_id")).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return fit_voting_model(docs.select(F.col("doc_id").alias("id"), "text"), train)


def held_out(id_col: str):
    """Whether a row belongs to the third that is kept for measuring accuracy."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents outside the held-out third."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    scored = score_texts(docs.select("doc_id", "text"), _model_from(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least 0.5, with their columns as they were."""
    return docs.where(text_score(F.col("text"), _model_from(docs, labels)) >= 0.5)
