"""Rearranged texts against a plain version over code points, and exact restoration."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from rillflow.llm.fill_in_middle import LineTree, fill_in_middle, restored

COLUMNS = "doc_id long, text string, form string, output string, lines string"


def expected(doc_id, text, percent=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k: 8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(5)
    odd = [None, "", "\n", "\n\n\n", "one line", "ends\n", "a < b\n<\n<S\n>", "holds <M> itself\nand more", "é\n漢字\n🙂🙂\r\n\x00x",
           "x" * 50_000 + "\n" + "🙂" * 9_000, "line\n" * 30_000]
    return odd + ["".join(rng.choice(["a", "é", "漢", "🙂", "\n", " "]) * rng.randint(1, 400) for _ in range(rng.randint(0, 60)))
                  for _ in range(60)]


def test_equals_the_plain_version_and_restores(spark):
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts())] * 2 + [(None, "a\nb\nc", "", "", "")]
    for percent in (100, 40):
        made = fill_in_middle(spark.createDataFrame(rows, COLUMNS), percent=percent)
        assert made.columns == ["doc_id", "text", "lines", "form", "prefix_chars", "middle_chars", "output"]
        found = made.withColumn("back", restored(made["output"], made["form"])).collect()
        assert len(found) == len(rows)
        for row in found:
            assert tuple(row)[2:7] == expected(row.doc_id, row.text, percent)
            assert row.back == (row.text or "")


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], COLUMNS)).collect() == []


def test_tree_finds_every_line_with_blocks_of_any_size():
    text = "ab\n\né漢\n" * 20 + "tail"
    raw = np.frombuffer(text.encode(), np.uint8)
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    for block in (1, 2, 3, 7, 64, 4096):
        tree = LineTree(raw, block)
        assert tree.lines == len(lines)
        assert [tree.characters_before(k) for k in range(len(lines) + 1)] == [len("".join(lines[:k])) for k in range(len(lines) + 1)]
