"""Column functions against plain-Python statements of the same rules, on generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillflow.functions import columns as C
from rillflow.functions.registered import register_string_hash


def split_drop_trailing(s: str, pattern: str) -> list[str]:
    """Split at every match, then drop trailing empty pieces unless there was no match at all."""
    pieces = re.split(pattern, s, flags=re.DOTALL)
    if len(pieces) == 1:
        return pieces
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def control_trim(s: str) -> str:
    return s.strip("".join(chr(c) for c in range(0x21)))


def string_hash(s: str) -> int:
    units = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[i:i + 2], "big")) % 2 ** 32
    return h - 2 ** 32 if h >= 2 ** 31 else h


# strings drawn from separators, spaces, control bytes, a no-break space and some letters
texts = st.text(alphabet=st.sampled_from(list("ab./?, \t\r\n\x85\x01\xa0\xe9") + ["\U0001F600"]), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_split_trim_and_action_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", C.split_drop_trailing("s", " ").alias("space"), C.split_drop_trailing("s", ",").alias("comma"),
                    C.control_trim("s").alias("trim"), C.url_action("s").alias("action"),
                    C.url_path("s").alias("path")).collect()
    for row in got:
        s = row["s"]
        assert row["space"] == split_drop_trailing(s, " ")
        assert row["comma"] == split_drop_trailing(s, ",")
        assert row["trim"] == control_trim(s)
        pieces = split_drop_trailing(s, "./")
        assert row["action"] == (pieces[1] if len(pieces) > 1 else None)
        assert row["path"] == s.split("?", 1)[0]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=30))
def test_string_hash_matches_python(spark, values):
    register_string_hash(spark)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for row in df.select("s", F.call_function("string_hash", F.col("s")).alias("h")).collect():
        assert row["h"] == string_hash(row["s"])
