"""Encode whole texts by looking up their words, so that a worker encodes a repeated word once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillflow.llm.shingles import text_buffers

_LONGEST = 64                        # bytes; longer words are encoded every time
# Kinds of characters; all from _OTHER on are visible.
_UNSURE, _BREAK, _SPACE, _OTHER, _SYMBOL, _DIGIT, _LETTER = range(7)


def _kind(char: str) -> int:
    if char.isspace() or char < " " or char == "\x7f":
        return _SPACE if char == " " else _BREAK if "\t" <= char <= "\r" else _UNSURE
    if char < "\u0530" and char.isalpha():   # letters in every version of Unicode
        return _LETTER
    return _OTHER if char == "'" or char > "\x7f" else _DIGIT if char.isdigit() else _SYMBOL


_KINDS = np.array([_kind(chr(code)) for code in range(1 << 16)], np.uint8)
_BYTE_KINDS = _KINDS[:256].tobytes()


def packed(ids: Iterable[int]) -> bytes:
    """``ids`` as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


def _byte_kinds(raw: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of UTF-8 texts belongs to."""
    kinds = np.frombuffer(bytearray(raw.tobytes().translate(_BYTE_KINDS)), np.uint8)
    leads = np.flatnonzero(raw >= 0xC0)
    if len(leads):
        first, second, third = (raw.take(leads + k, mode="clip").astype(np.int32) for k in range(3))
        code = np.where(first < 0xE0, (first & 31) << 6 | second & 63, (first & 15) << 12 | (second & 63) << 6 | third & 63)
        found = np.where(first < 0xF0, _KINDS[code], np.uint8(_OTHER))
        for k, least in enumerate((0xC0, 0xC0, 0xE0, 0xF0)):
            kinds[leads[first >= least] + k] = found[first >= least]
    return kinds


def word_starts(raw: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where words start in UTF-8 texts that lie end to end between ``edges``.

    Cuts are made only where byte-level tokenizers always make one: before white space behind a visible
    character, before the last of several white characters ahead of a visible one, behind it unless it is a
    space, and between letters, digits and ASCII symbols.  Apostrophes and unusual characters stay joined.
    """
    kinds = _byte_kinds(raw)
    cut, visible, white = np.zeros(len(raw) + 1, bool), kinds >= _OTHER, (kinds == _SPACE) | (kinds == _BREAK)
    before, here = kinds[:-1], kinds[1:]
    cut[1:-1] = visible[:-1] & white[1:] | (before != here) & (before > _OTHER) & (here > _OTHER)
    ahead = np.append(visible[1:], False)
    ahead[edges[1:][edges[1:] > 0] - 1] = False                       # a text ends here
    cut[1:-1] |= white[:-1] & white[1:] & ahead[1:]
    cut[edges] = True
    cut[1:-1] |= cut[:-2] & (before == _BREAK) & visible[1:]
    return np.flatnonzero(cut[:-1])


class WordCache:
    """Token ids of whole texts, from an encoder that never merges across the borders of words.

    Words are found as in :func:`word_starts`.  ``encode`` turns a list of strings into a list of
    :func:`packed` ids.  A text that holds one of the ``special`` strings goes to ``encode`` uncut.
    Up to ``entries`` words are remembered, about 50 bytes each; the more frequent half outlives the others.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], special: tuple[str, ...] = (),
                 entries: int = 400_000):
        self.encode, self.special, self.entries = encode, special, entries
        self.words = pa.array([], pa.large_string())
        self.table = pa.array([], pa.list_(pa.int32()))   # ids of each word
        self.uses = np.zeros(0, np.int64)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and where those of each text start and end."""
        raw, edges = text_buffers(texts)
        starts = word_starts(raw, edges)
        uncut = np.zeros(len(texts), bool)
        for string in self.special:
            uncut |= pc.match_substring(texts, string).to_numpy(zero_copy_only=False)
        if uncut.any():
            text = np.searchsorted(edges, starts, side="right") - 1
            starts = starts[~uncut[text] | (starts == edges[text])]
        ends = pa.py_buffer(np.append(starts, len(raw)))
        return pa.LargeStringArray.from_buffers(len(starts), ends, pa.py_buffer(raw)), np.searchsorted(starts, edges)

    def _remember(self, words: pa.Array, table: pa.ListArray, uses: np.ndarray) -> None:
        kept = np.flatnonzero(pc.binary_length(words).to_numpy() <= _LONGEST)
        if len(kept) > self.entries:
            half = self.entries // 2
            kept = kept[np.argpartition(uses[kept], len(kept) - half)[len(kept) - half:]]
            uses = uses // 2                                              # old uses count less and less
        if len(kept) < len(words):
            words, table, uses = words.take(pa.array(kept)), table.take(pa.array(kept)), uses[kept]
        self.words, self.table, self.uses = words, table, uses

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; null texts have none."""
        words, edges = self._words(texts.fill_null(""))
        known = len(self.words)
        coded = pa.concat_arrays([self.words, words]).dictionary_encode()  # known words keep their places
        which, distinct = coded.indices.slice(known), coded.dictionary
        made = self.encode(distinct.slice(known).to_pylist()) if len(distinct) > known else []
        ends = np.cumsum([0, *map(len, made)]) // 4
        new = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(made), "<i4")))
        table = pa.concat_arrays([self.table, new])
        uses = np.bincount(which.to_numpy(), minlength=len(distinct))
        uses[:known] += self.uses
        self._remember(distinct, table, uses)
        ids = table.take(which)
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(edges)), ids.values)
