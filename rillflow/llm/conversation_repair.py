"""Repair the structure of conversations with the cheapest edits.

A valid conversation may open with a system turn and then alternates between user and assistant, ending
with the assistant.  Every way to edit a conversation is a path through a lattice whose nodes pair the
rows read so far with the last turn kept.  The cheapest is found by an auction: every node has a price, a
path grows from the start towards the cheapest neighbour, and where it is stuck the price of its last
node rises and the path draws back.  At the end only arcs of shortest paths cost exactly the difference in
price of their nodes; following these, the alphabetically first edits are read off.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import ship_package

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5   # costs; the last is added for a kept row without an end
RUN = 32                                                  # rows of a conversation whose prices are settled at a time

# Positions in a valid conversation: nothing yet, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT,
         (_ASSISTANT, "u"): _USER}
_NEXT = (_USER, _USER, _ASSISTANT, _USER)                 # where a new or renamed turn leads
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}


class EditLattice:
    """Edits of one conversation, given as a letter for each row's role and its fault.

    Faults are ``B`` (blank) and ``D`` (duplicate), which must go, ``T`` (truncated) and a dot for none.
    """

    def __init__(self, roles: str, faults: str):
        self.roles, self.faults, self.rows = roles, faults, len(roles)
        self.price = [0] * (4 * (self.rows + 1))
        self.settled = {4 * self.rows + _START, 4 * self.rows + _ASSISTANT}  # nodes whose price is their distance

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """``(letter, cost, next node)`` of each edit at ``node``, in alphabetical order."""
        row, position = divmod(node, 4)
        insert = ("I", INSERT, 4 * row + _NEXT[position])
        if row == self.rows:
            return [insert]
        arcs, fault = [("D", DELETE, node + 4), insert], self.faults[row]
        if fault not in "BD":
            extra = TRUNCATED if fault == "T" else 0
            kept = _KEPT.get((position, self.roles[row]))
            if kept is not None:
                arcs.append(("K", KEEP + extra, 4 * (row + 1) + kept))
            arcs.append(("R", REROLE + extra, 4 * (row + 1) + _NEXT[position]))
        return arcs

    def _auction(self, origin: int) -> None:
        """Raise prices until a path from ``origin`` reaches a settled node; then ``origin`` is settled too."""
        price, path = self.price, [origin]
        while path[-1] not in self.settled:
            node = path[-1]
            cost, following = min((cost + price[end], end) for _, cost, end in self.arcs(node))
            if price[node] < cost:
                price[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
        self.settled.add(origin)

    def solve(self) -> tuple[int, str]:
        """Cost and letters of the cheapest edits, the alphabetically first of them.

        Long conversations are settled from their last run of rows to the first, so that a path never
        draws back over more than a run and the work grows with the number of rows.
        """
        for row in range((self.rows - 1) // RUN * RUN, 0, -RUN):
            for position in range(4):
                self._auction(4 * row + position)
        self._auction(0)
        last, price, dead = {4 * self.rows + _START, 4 * self.rows + _ASSISTANT}, self.price, set()
        path, letters = [0], []
        while path[-1] not in last:
            node = path[-1]
            for letter, cost, end in self.arcs(node):
                if price[node] == cost + price[end] and end not in dead:
                    path.append(end)
                    letters.append(letter)
                    break
            else:
                dead.add(path.pop())
                letters.pop()
        return price[0], "".join(letters)


def edited_rows(letters: str, roles: str) -> list[tuple[int | None, str | None]]:
    """Each turn after the edits: its row, if it had one, and its role, if that is new."""
    row, position, out = 0, _START, []
    for letter in letters:
        if letter == "K":
            position = _KEPT[position, roles[row]]
            out.append((row, None))
        elif letter != "D":
            position = _NEXT[position]
            out.append((row if letter == "R" else None, _ROLES[position]))
        row += letter != "I"
    return out


def _solve(roles: pa.Array, faults: pa.Array) -> pa.Array:
    known, out = {}, []
    for key in zip(roles.to_pylist(), faults.to_pylist(), strict=True):
        if key not in known:
            cost, letters = EditLattice(*key).solve()
            known[key] = {"cost": cost, "audit": letters,
                          "turns": [{"row": r, "role": role} for r, role in edited_rows(letters, key[0])]}
        out.append(known[key])
    return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(
        pa.struct([("row", pa.int32()), ("role", pa.string())])))]))


_SPACE = r"\x20\x09-\x0D"


def _fault(text: Column, first: Column) -> Column:
    """Letter of a row's first fault."""
    return (F.when(~F.rlike(text, F.lit(f"[^{_SPACE}]")), "B").when(~first, "D")
             .when(~F.rlike(text, F.lit(rf"[.!?][{_SPACE}]*\z")), "T").otherwise("."))


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, cheapest edits and repaired turns.

    Rows go by ``turn``, nulls first, then by role and text.  Counts of faults are ``blank``, ``duplicate``
    (role and text seen before) and ``truncated`` (no full stop, exclamation or question mark at the end);
    each row has at most one, in this order.  ``gaps`` counts missing turn numbers and ``illegal`` adjacent
    rows whose roles may not follow each other.  ``cost`` and ``audit`` describe the edits, a letter each:
    Keep, Rerole to user or assistant, Delete, Insert an empty turn.  ``repaired`` lists (role, text).

    Null roles and texts count as one space.  Repeated rows are duplicates.  Other columns are ignored.
    ``conv_ids`` (conv_id) names conversations to return even if they have no rows: with zeros, no edits
    and no turns.  A conversation is one row of the result, so its turns are gathered in one task.
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("fault", _fault(F.col("text"), F.row_number().over(seen) == 1))
    row = F.struct("turn", "role", "text", (F.col("fault") == "D").alias("again"), "fault")
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"),
                                        F.coalesce(numbers, F.lit(0)).alias("gaps"))
    if conv_ids is not None:
        ids = conv_ids.select(F.col("conv_id").alias("id")).distinct()
        whole = (ids.join(whole, F.col("id").eqNullSafe(F.col("conv_id")), "left")
                    .select(F.col("id").alias("conv_id"), F.coalesce("rows", F.array()).alias("rows"),
                            F.coalesce("gaps", F.lit(0)).alias("gaps")))
    initials = F.array_join(F.transform("rows", lambda r: F.rpad(F.substring(r["role"], 1, 1), 1, " ")), "")
    faults = F.array_join(F.transform("rows", lambda r: r["fault"]), "")
    solved = whole.withColumns({"roles": initials, "faults": faults}).withColumn("edits", F.arrow_udf(
        _solve, "cost long, audit string, turns array<struct<row:int,role:string>>")("roles", "faults"))
    places = F.sequence(F.lit(1), F.greatest(F.length("roles") - 1, F.lit(1)))
    illegal = F.size(F.filter(places, lambda k: (k < F.length("roles")) & ~F.substring(F.col("roles"), k, F.lit(2)).isin(
        "su", "ua", "au"))).cast("long")
    repaired = F.transform("edits.turns", lambda t: F.struct(
        F.coalesce(t["role"], F.get("rows", t["row"])["role"]).alias("role"),
        F.coalesce(F.get("rows", t["row"])["text"], F.lit("")).alias("text")))
    return solved.select(
        "conv_id", "gaps", *(F.regexp_count("faults", F.lit(letter)).cast("long").alias(name)
                             for name, letter in (("blank", "B"), ("duplicate", "D"), ("truncated", "T"))),
        illegal.alias("illegal"), F.col("edits.cost").alias("cost"), F.col("edits.audit").alias("audit"),
        repaired.alias("repaired"))


def repair_digests(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults and edits of every conversation, with a digest of its repaired turns in place of them."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns, conv_ids).withColumn(
        "repaired_sha256", F.sha2(lines.cast("binary"), 256)).drop("repaired")
