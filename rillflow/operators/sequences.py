"""Event-sequence detection per key: adjacent runs, followed-by with a deadline, state machines.

Matching is per key in (event time, tie-breaker) order.  Matches may overlap: k adjacent hits of a
three-step pattern give k - 2 matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.columns import floor_start
from rillflow.operators import keyed
from rillflow.session import checkpoint_root, ship_package


def adjacent_matches(df: DataFrame, key: str, ts_col: str, tie_col: str, hit: Column, n: int,
                     within_ms: int | None = None, chunk_ms: int = keyed.DEFAULT_CHUNK_MS) -> DataFrame:
    """Every position where ``n`` adjacent rows of a key all satisfy ``hit``.

    Returns key, ``times`` (the n event times in order), first_ts and last_ts.  With ``within_ms``
    a match also needs ``last_ts - first_ts < within_ms``.  A null ``hit`` counts as a miss and
    breaks a run.  The look-back over the previous n - 1 rows runs per (key, time chunk).
    """
    marked = df.select(key, ts_col, tie_col, F.coalesce(hit, F.lit(False)).alias("_hit"))
    prev = keyed.with_previous_values(marked, key, ts_col, tie_col, ["_hit", ts_col], n - 1, chunk_ms, prefix="_p")
    cond = F.col("_hit")
    for i in range(1, n):
        cond = cond & F.coalesce(F.col(f"_p{i}__hit"), F.lit(False))
    times = F.array(*[F.col(f"_p{i}_{ts_col}") for i in range(n - 1, 0, -1)], F.col(ts_col))
    out = prev.where(cond).select(key, times.alias("times"))
    out = out.select(key, "times", F.col("times")[0].alias("first_ts"), F.col("times")[n - 1].alias("last_ts"))
    if within_ms is not None:
        out = out.where(F.col("last_ts") - F.col("first_ts") < F.lit(within_ms))
    return out


def adjacent_stage_matches(df: DataFrame, key: str, ts_col: str, tie_col: str, stages: list[Column],
                           chunk_ms: int = keyed.DEFAULT_CHUNK_MS) -> DataFrame:
    """Strict contiguity with one predicate per stage: rows i-n+1 .. i satisfy stages[0] .. stages[n-1].

    Returns key plus ``stage_0_ts`` .. ``stage_{n-1}_ts``.
    """
    n = len(stages)
    cols = [F.coalesce(s, F.lit(False)).alias(f"_s{i}") for i, s in enumerate(stages)]
    marked = df.select(key, ts_col, tie_col, *cols)
    stage_cols = [f"_s{i}" for i in range(n)]
    prev = keyed.with_previous_values(marked, key, ts_col, tie_col, [*stage_cols, ts_col], n - 1, chunk_ms,
                                      prefix="_p")
    cond = None
    outs = []
    for i in range(n):
        back = n - 1 - i
        ok = F.col(f"_s{i}") if back == 0 else F.coalesce(F.col(f"_p{back}__s{i}"), F.lit(False))
        ts = F.col(ts_col) if back == 0 else F.col(f"_p{back}_{ts_col}")
        cond = ok if cond is None else (cond & ok)
        outs.append(ts.alias(f"stage_{i}_ts"))
    return prev.where(cond).select(key, *outs)


def followed_by(df: DataFrame, key: str, ts_col: str, tie_col: str, is_start: Column, is_end: Column,
                within_ms: int) -> DataFrame:
    """For every start row, the first end row after it in (ts, tie) order, and whether it came in time.

    Returns the start rows with ``end_ts`` (time of the first later end row, or null) and
    ``matched`` (``end_ts - ts < within_ms``).  One end row may close several starts.  The search
    runs as a running minimum over the key's rows in descending order, so each row is visited once.
    """
    marked = df.withColumn("_start", F.coalesce(is_start, F.lit(False))).withColumn(
        "_end", F.coalesce(is_end, F.lit(False)))
    desc = Window.partitionBy(key).orderBy(F.col(ts_col).desc(), F.col(tie_col).desc())
    later = desc.rowsBetween(Window.unboundedPreceding, -1)
    found = marked.withColumn("end_ts", F.min(F.when(F.col("_end"), F.col(ts_col))).over(later))
    starts = found.where(F.col("_start"))
    matched = F.col("end_ts").isNotNull() & (F.col("end_ts") - F.col(ts_col) < F.lit(within_ms))
    return starts.withColumn("matched", F.coalesce(matched, F.lit(False))).drop("_start", "_end")


_MAX_TRANSITIONS = 100_000


def run_state_machine(df: DataFrame, key: str, ts_col: str, tie_col: str, input_col: str,
                      transitions: DataFrame, start_state: str = "start", accept_state: str = "alert",
                      from_col: str = "from_state", input_key: str = "input", to_col: str = "to_state",
                      chunk_ms: int = keyed.DEFAULT_CHUNK_MS) -> DataFrame:
    """Run a transition table over each key's inputs and return the rows after which the machine accepts.

    The state starts at ``start_state``; an input with no transition (or null) leads back to it.
    Transitions compose, so a key's history is cut into (key, time chunk) pieces that run in
    parallel: each piece is simulated from every possible entry state at once, recording per row
    which entry states put the machine in the accepting state, and the piece's map from entry
    state to exit state.  Folding those maps over a key's pieces (one small row per piece) gives
    each piece's real entry state, and a join keeps the rows that accept from it.  The transition
    table is checked to be small before it is shipped to the tasks.
    """
    ship_package(df.sparkSession)
    n = transitions.count()
    if n > _MAX_TRANSITIONS:
        raise ValueError(f"transition table has {n} rows; at most {_MAX_TRANSITIONS} are supported")
    table = {(r[from_col], r[input_key]): r[to_col] for r in transitions.collect()}
    states = sorted({start_state, accept_state} | {a for a, _ in table} | set(table.values()))
    inputs = sorted({i for _, i in table if i is not None})
    state_ix = {st: i for i, st in enumerate(states)}
    input_ix = {x: i for i, x in enumerate(inputs)}
    start_ix, accept_ix = state_ix[start_state], state_ix[accept_state]
    # step[s, i] = next state from state s on input i; the extra last column is "any other input"
    step = np.full((len(states), len(inputs) + 1), start_ix, dtype=np.int64)
    for (a, x), b in table.items():
        if x is not None:
            step[state_ix[a], input_ix[x]] = state_ix[b]
    n_states = len(states)

    key_type = df.schema[key].dataType
    rows = (df.select(F.col(key).alias("_k"), floor_start(ts_col, chunk_ms).alias("_chunk"),
                      F.col(ts_col).alias("_ts"), F.col(tie_col).alias("_tie"), F.col(input_col).alias("_in"))
              .repartition(F.col("_k"), F.col("_chunk"))
              .sortWithinPartitions("_k", "_chunk", "_ts", "_tie"))
    out_schema = T.StructType([
        T.StructField("_k", key_type), T.StructField("_chunk", T.LongType()),
        T.StructField("_ts", df.schema[ts_col].dataType), T.StructField("_tie", df.schema[tie_col].dataType),
        T.StructField("_from", T.ArrayType(T.IntegerType())), T.StructField("_exit", T.ArrayType(T.IntegerType()))])

    step_rows = step.tolist()
    identity = tuple(range(n_states))

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, current = None, identity
        summaries = []
        for pdf in batches:
            codes = pdf["_in"].map(input_ix).fillna(len(inputs)).astype("int64").tolist()
            ks, cs = pdf["_k"].tolist(), pdf["_chunk"].tolist()
            accepted_from = [None] * len(pdf)
            for i, code in enumerate(codes):
                g = (ks[i], cs[i])
                if g != group:
                    if group is not None:
                        summaries.append((*group, list(current)))
                    group, current = g, identity
                current = tuple(step_rows[st][code] for st in current)
                if accept_ix in current:
                    accepted_from[i] = [j for j, st in enumerate(current) if st == accept_ix]
            hits = pdf.assign(_from=accepted_from)[[x is not None for x in accepted_from]]
            yield hits[["_k", "_chunk", "_ts", "_tie", "_from"]].assign(_exit=None)
        if group is not None:
            summaries.append((*group, list(current)))
        if summaries:
            yield pd.DataFrame({"_k": [x[0] for x in summaries], "_chunk": [x[1] for x in summaries],
                                "_ts": None, "_tie": None, "_from": None, "_exit": [x[2] for x in summaries]})

    # written once to the shared checkpoint folder: both uses below read it, and a lost executor
    # does not send the simulation back to the start (persisted first so it runs only once)
    checkpoint_root(df.sparkSession)
    computed = rows.mapInPandas(simulate, out_schema).persist()
    simulated = computed.checkpoint()
    computed.unpersist()

    def entry_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), start_ix
        for pdf in batches:
            entries = []
            for k, exit_map in zip(pdf["_k"].tolist(), pdf["_exit"].tolist()):
                if k != current:
                    current, state = k, start_ix
                entries.append(state)
                state = int(exit_map[state])
            yield pd.DataFrame({"_k": pdf["_k"], "_chunk": pdf["_chunk"], "_entry": entries})

    # one row per (key, chunk): bounded by the keys' time span, folded in key and chunk order
    chunks = (simulated.where(F.col("_exit").isNotNull()).select("_k", "_chunk", "_exit")
                       .repartition(F.col("_k")).sortWithinPartitions("_k", "_chunk"))
    entries = chunks.mapInPandas(
        entry_states, T.StructType([T.StructField("_k", key_type), T.StructField("_chunk", T.LongType()),
                                    T.StructField("_entry", T.IntegerType())]))
    hits = simulated.where(F.col("_exit").isNull()).join(entries, ["_k", "_chunk"])
    accepted = hits.where(F.array_contains("_from", F.col("_entry")))
    return accepted.select(F.col("_k").alias(key), F.col("_tie").alias(tie_col), F.col("_ts").alias(ts_col))
