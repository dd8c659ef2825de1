"""Repaired conversations against a search over all edits."""

from __future__ import annotations

import functools
import itertools
import random
import re

from rillflow.llm import conversation_repair as repair

VALID = re.compile(r"(s?(ua)+)?")
COLUMNS = "conv_id long, turn int, role string, text string, rows string, fault string"


def plain_solution(roles, faults):
    """Cheapest edits, alphabetically first, by comparing all choices from the end."""
    following = {"": "u", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(row, last, inserts):
        found = [(0, "")] if row == len(roles) and last in ("", "a") else []
        if inserts < 2:
            cost, letters = best(row, following[last], inserts + 1)
            found.append((cost + 5, "I" + letters))
        if row < len(roles):
            cost, letters = best(row + 1, last, 0)
            found.append((cost + 2, "D" + letters))
            if faults[row] not in "BD":
                extra = 5 * (faults[row] == "T")
                if roles[row] == following[last] or (last == "" and roles[row] == "s"):
                    cost, letters = best(row + 1, roles[row], 0)
                    found.append((cost + extra, "K" + letters))
                cost, letters = best(row + 1, following[last], 0)
                found.append((cost + extra + 1, "R" + letters))
        return min(found, default=(10**9, ""))
    return best(0, "", 0)


def test_edits_equal_the_plain_search():
    for size in range(6):
        for roles in itertools.product("sua ", repeat=size):
            faults = "".join(random.Random(str(roles)).choice("...BDT") for _ in roles)
            assert repair.EditLattice("".join(roles), faults).solve() == plain_solution("".join(roles), faults)


def test_long_conversations_are_settled_in_runs():
    rng = random.Random(2)
    for size in (31, 32, 33, 64, 65, 200, 300):
        roles = "".join(rng.choice("suaua") for _ in range(size))
        faults = "".join(rng.choice(".....BDT") for _ in range(size))
        assert repair.EditLattice(roles, faults).solve() == plain_solution(roles, faults)
    assert repair.EditLattice("ua" * 20_000, "." * 40_000).solve() == (0, "K" * 40_000)


def report(rows):
    """The expected result of one conversation from its (turn, role, text) rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = "", set()
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults += "B" if not body else "D" if (role, text) in seen else "T" if body[-1] not in ".!?" else "."
        seen.add((role, text))
    roles = "".join(r[:1] or " " for _, r, _ in rows)
    cost, letters = plain_solution(roles, faults)
    turns = [t for t, *_ in rows if t is not None]
    out, row, last = [], 0, ""
    for letter in letters:
        new = "assistant" if last == "u" else "user"
        if letter in "KR":
            out.append((rows[row][1] if letter == "K" else new, rows[row][2]))
        elif letter == "I":
            out.append((new, ""))
        last = out[-1][0][:1] if out else ""
        row += letter != "I"
    assert VALID.fullmatch("".join(r[:1] for r, _ in out))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults.count("B"), faults.count("D"), faults.count("T"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, letters, out)


def test_conversations_are_repaired_whole(spark):
    rng = random.Random(6)  # made-up chat turns
    said = ["Hello.", "Hello", "", " \n", None, "Is it?", "Yes! ", "line one\nline two. ", "x" * 100_000 + "."]
    talks = {key: [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", "assistant", None, "", "tool"]),
                    rng.choice(said)) for _ in range(rng.randint(1, 9))] for key in [None, *range(80)]}
    rows = [(key, *row, "r", "f") for key, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(key,) for key in [*talks, 999, 999]], "conv_id long")
    found = repair.repair_conversations(spark.createDataFrame(rows, COLUMNS), ids).collect()
    assert {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in found} == {
        **{key: report(talk) for key, talk in talks.items()}, 999: (0, 0, 0, 0, 0, 0, "", [])}
    assert len(found) == len(talks) + 1


def test_empty_table(spark):
    assert repair.repair_digests(spark.createDataFrame([], COLUMNS)).collect() == []
