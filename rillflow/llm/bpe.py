"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a word ends in exactly one token.  It is among the tokens that match
the end of the prefix, which an automaton finds, and is the one that fits behind the last token of
the prefix before it: encoding the two tokens' bytes together must give the same two tokens.  Going
back from the end of the word, token by token, gives the exact ids in time linear in its length,
however long the word is.
"""

from __future__ import annotations

import functools
import json
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.shingles import text_slices
from rillflow.llm.token_cache import WordCache, packed
from rillflow.session import ship_package

TOKENIZER = "byte_bpe_50k.json"
# How byte-level tokenizers cut a text into words before any pair is merged.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENDLESS = 1 << 60
_PAIRS = 1 << 19                     # pairs of tokens whose fit is remembered
_BORDER = "\u0200"                   # stands between words and for no byte


def byte_letters() -> str:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (chr(256 + i) for i in range(256))
    return "".join(chr(b) if b in shown else next(hidden) for b in range(256))


class PrefixEncoder:
    """Encoder and decoder of a byte-level BPE vocabulary, given as the text of its tokenizer file."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = str.maketrans({b: c for b, c in enumerate(byte_letters())})
        raw = {c: bytes([b]) for b, c in enumerate(byte_letters())}
        self.bytes = {i: b"".join(raw[c] for c in token) for token, i in vocab.items()}
        self.bytes |= {i: content.encode() for content, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}                       # of each mergeable pair
        self.made = {i: (-1, i, i) for i in vocab.values()}              # rank, left and right half of each token
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[vocab[left], vocab[right]] = rank
            self.made[vocab[left + right]] = (rank, vocab[left], vocab[right])
        self.sizes = [0] * (max(self.bytes) + 1)
        for i, token in self.bytes.items():
            self.sizes[i] = len(token)
        self.table = pa.array([self.bytes.get(i, b"") for i in range(len(self.sizes))], pa.large_binary())
        self.ends = ahocorasick.Automaton()
        for token, i in sorted(vocab.items(), key=lambda x: self.made[x[1]][0]):
            rank, left, right = self.made[i]
            if rank < 0 or self._stays(left, right, rank):
                self.ends.add_word(token, i)
        self.ends.make_automaton()
        self.fits: dict[int, bool] = {}                                  # known answers of _stays by pair
        self.words = regex.compile(WORD_PATTERN)
        self.split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def _stays(self, left: int, right: int, before: int = _ENDLESS) -> bool:
        """Whether no merge of rank under ``before`` joins what lies on both sides of the border of two tokens.

        Merges are taken back from the latest: of equal ranks the left one was made first.
        """
        while True:
            if self.rank.get((left, right), _ENDLESS) < before:
                return False
            (made_left, _, inner_left), (made_right, inner_right, _) = self.made[left], self.made[right]
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left, before = inner_left, made_left
            else:
                right, before = inner_right, made_right + 1

    def _last_tokens(self, letters: str) -> list[int]:
        """The last token of the encoding of every prefix of the words in ``letters``; -1 at their borders."""
        last, sizes, fits, done = [-1] * (len(letters) + 1), self.sizes, self.fits, -1
        if len(fits) > _PAIRS:
            fits.clear()
        for end, token in self.ends.iter(letters):
            if end != done:
                left = last[end - sizes[token]]
                if left >= 0:
                    fit = fits.get(pair := left << 32 | token)
                    if fit is None:
                        fit = fits[pair] = self._stays(left, token)
                    if not fit:
                        continue
                last[end], done = token, end
        return last

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word; special tokens are words."""
        if not words:
            return []
        letters = _BORDER.join([word.encode().decode("latin-1") for word in words]).translate(self.letters)
        last, sizes, ids, end = self._last_tokens(letters), self.sizes, [], len(letters) - 1
        while end >= 0:
            token = last[end]
            ids.append(token)
            end -= sizes[token] if token >= 0 else 1
        ids = np.array(ids[::-1], np.int32)
        border = ids < 0
        ends = [*(np.flatnonzero(border) - np.arange(np.count_nonzero(border))).tolist(), len(ids) - np.count_nonzero(border)]
        data = ids[~border].astype("<u4").tobytes()
        out = [data[4 * a: 4 * b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        return [packed([self.special[word]]) if word in self.special else found for word, found in zip(words, out, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text; the strings of special tokens become their ids."""
        words, counts = [], []
        for text in texts:
            before, start = len(words), 0
            if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
                words.append(text)
            else:
                for found in self.split.finditer(text) if self.split else ():
                    words += [*self.words.findall(text[start: found.start()]), found[0]]
                    start = found.end()
                words += self.words.findall(text[start:])
            counts.append(len(words) - before)
        places = {word: i for i, word in enumerate(dict.fromkeys(words))}
        encoded, at, out = self.encode_words(list(places)), 0, []
        for count in counts:
            out.append(b"".join([encoded[places[word]] for word in words[at: at + count]]))
            at += count
        return out

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no valid UTF-8 become replacement characters."""
        tokens = self.table.take(ids.values)
        ends = np.frombuffer(tokens.buffers()[1], np.int64)[ids.offsets.to_numpy()]
        size, data = int(ends[-1]) if len(ends) else 0, tokens.buffers()[2]
        texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(ends.tobytes()), data if size else pa.py_buffer(b""))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in texts.cast(pa.large_binary()).to_pylist()], pa.string())
        return texts.cast(pa.string())


@functools.lru_cache(1)
def _encoder(tokenizer: str) -> tuple[PrefixEncoder, WordCache]:
    encoder = PrefixEncoder(tokenizer)
    return encoder, WordCache(encoder.encode, tuple(encoder.special))


def read_tokenizer(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with the token ``ids`` of each whole text and, if asked for, the text ``decoded`` from them.

    ``tokenizer`` is the text of a byte-level BPE tokenizer file.  Null and empty texts have no ids and
    decode to an empty text.  Columns of the names added that are already there are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def run(texts: pa.Array) -> pa.Array:
        from rillflow.llm import bpe  # the imported module keeps its encoder from task to task

        encoder, cache = bpe._encoder(shared.value)
        ids = pa.concat_arrays([cache.ids(part) for _, part in text_slices(texts, 2 << 20)])
        return pa.StructArray.from_arrays([ids, encoder.decode(ids)] if decode else [ids], names=added)

    added = ["ids", "decoded"] if decode else ["ids"]
    encode = F.arrow_udf(run, "ids array<int>, decoded string" if decode else "ids array<int>")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    return (docs.select(*kept, encode(F.coalesce(text_col, F.lit(""))).alias("_encoded"))
                .select(*kept, *(F.col(f"_encoded.{name}") for name in added)))


def encoded_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    return encode_texts(docs.select("doc_id", "text"), tokenizer, decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's byte-pair encoding and of its round trip."""
    return encoded_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")), read_tokenizer())
