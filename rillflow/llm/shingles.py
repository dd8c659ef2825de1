"""Word shingles of whole texts as 64-bit hashes, computed for an Arrow batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd multipliers of the two hash levels (bytes of a word, words of a shingle); any odd numbers do.
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end and the n + 1 offsets of the texts in them (nulls are empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (runs of bytes above 32) of all texts, and the text number of each word."""
    raw, offsets = text_buffers(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    solid = raw > 32
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    begins[edges] = solid[edges]  # a word never runs on from the text before
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | begins[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.cumsum(_BYTE_CODES[raw] * _powers(_BYTE_STEP, len(raw)), dtype=np.uint64)
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    inverse = _powers(pow(_BYTE_STEP, -1, 2**64), len(raw))  # takes a word's hash back to position 0
    return mix((sums[last] - before) * inverse[first]), np.searchsorted(offsets, first, side="right") - 1


def shingles(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text: text number and 48-bit hash, sorted by both.

    A shingle is ``words`` consecutive words, whatever white space lies between them.  A text with
    fewer words has one shingle of all its words; a text without words has none.
    """
    hashes, owner = word_hashes(texts)
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    counts = np.bincount(owner, minlength=len(texts))
    left = np.cumsum(counts)[owner] - np.arange(n)  # words from here to the end of the text
    total = np.zeros(n, np.uint64)
    for k in range(words):
        following = np.zeros(n, np.uint64)
        following[: max(n - k, 0)] = hashes[k:]
        total = total * np.uint64(_WORD_STEP) + np.where(left > k, following, np.uint64(0))
    whole = (left >= words) | ((counts[owner] < words) & (left == counts[owner]))
    owner, total = owner[whole], mix(total[whole]) >> np.uint64(16)
    out = []
    for low in range(0, len(texts), 1 << 16):  # text number and hash share one sortable word
        a, b = np.searchsorted(owner, [low, low + (1 << 16)])
        keys = np.unique(((owner[a:b] - low).astype(np.uint64) << np.uint64(48)) | total[a:b])
        out.append(((keys >> np.uint64(48)).astype(np.int64) + low, keys & np.uint64((1 << 48) - 1)))
    return np.concatenate([x[0] for x in out]), np.concatenate([x[1] for x in out])


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20, max_texts: int = 1 << 30):
    """Cut an array of texts into runs of at most ``max_bytes`` (a longer text is a run of its own) and ``max_texts``."""
    lengths = np.diff(text_buffers(texts)[1])
    start, size = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if i > start and (size + n > max_bytes or i - start == max_texts):
            yield start, texts.slice(start, i - start)
            start, size = i, 0
        size += n
    if len(texts) > start:
        yield start, texts.slice(start)
