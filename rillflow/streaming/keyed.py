"""Per-key running operators on streams: rows are released in event-time order at the watermark.

A stream delivers a key's rows out of order and split across micro-batches.  The processor keeps
them in state until the watermark passes them, then walks each key's released rows in
(event time, tie-breaker) order with a small per-key step function, so the results equal the batch
operators'.  State keys are hash buckets of the user key, so one call serves many keys, and one
timer per bucket (at its earliest buffered row or due key) brings the bucket back when the watermark moves.

Buffered rows lie in the state by slots of event time and are released slot by slot, so a worker never holds
more of a bucket than the rows of one slot, however long the buffer or busy a key is.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rillflow.session import ship_package

SLOT_MS = 6 * 3_600_000     # width of the time slots that rows are buffered in
CHUNK_ROWS = 50_000         # rows taken in, or put out, at a time


class KeyedStep:
    """How one key's state advances on one row: ``start()`` gives the initial state and
    ``step(state, row)`` returns the new state and the output rows (tuples) for that row.

    A step with timers also says when a state is ``due`` (None: never), and ``fire(key, state)`` returns the new
    state and the output rows once the watermark has reached that time."""

    def start(self):
        raise NotImplementedError

    def step(self, state, row: dict) -> tuple[object, list[tuple]]:
        raise NotImplementedError

    def due(self, state) -> int | None:
        return None

    def fire(self, key, state) -> tuple[object, list[tuple]]:
        raise NotImplementedError


class RunningCountStep(KeyedStep):
    """Output (key, tie, ts, count so far)."""

    def __init__(self, key: str, ts_col: str, tie_col: str):
        self.key, self.ts_col, self.tie_col = key, ts_col, tie_col

    def start(self):
        return 0

    def step(self, state, row):
        state += 1
        return state, [(row[self.key], row[self.tie_col], row[self.ts_col], state)]


class RunningReduceStep(KeyedStep):
    """Output (key, tie, ts, value of the key's first row, largest ts so far)."""

    def __init__(self, key: str, ts_col: str, tie_col: str, value_col: str):
        self.key, self.ts_col, self.tie_col, self.value_col = key, ts_col, tie_col, value_col

    def start(self):
        return None

    def step(self, state, row):
        first, latest = (row[self.value_col], row[self.ts_col]) if state is None else state
        latest = max(latest, row[self.ts_col])
        return [first, latest], [(row[self.key], row[self.tie_col], row[self.ts_col], first, latest)]


class InactivityRunStep(KeyedStep):
    """Output (key, tie, ts, position in the run), a run restarting after ``gap_ms`` without rows."""

    def __init__(self, key: str, ts_col: str, tie_col: str, gap_ms: int):
        self.key, self.ts_col, self.tie_col, self.gap_ms = key, ts_col, tie_col, gap_ms

    def start(self):
        return None

    def step(self, state, row):
        ts = row[self.ts_col]
        count = 1 if state is None or ts - state[0] >= self.gap_ms else state[1] + 1
        return [ts, count], [(row[self.key], row[self.tie_col], ts, count)]


class EveryNthMeanStep(KeyedStep):
    """At every ``n``-th row of a key, output (key, k, floored mean of all its times so far)."""

    def __init__(self, key: str, ts_col: str, n: int):
        self.key, self.ts_col, self.n = key, ts_col, n

    def start(self):
        return [0, 0]

    def step(self, state, row):
        k, total = state[0] + 1, state[1] + row[self.ts_col]
        out = [(row[self.key], k, total // k)] if k % self.n == 0 else []
        return [k, total], out


class CountWindowStep(KeyedStep):
    """At every ``slide``-th row of a key, output (key, n, rows covered, first and last time) for its
    last ``size`` rows; the state keeps only the last ``size`` times."""

    def __init__(self, key: str, ts_col: str, size: int, slide: int):
        self.key, self.ts_col, self.size, self.slide = key, ts_col, size, slide

    def start(self):
        return [0, []]

    def step(self, state, row):
        n, recent = state[0] + 1, (state[1] + [row[self.ts_col]])[-self.size:]
        out = [(row[self.key], n, len(recent), recent[0], recent[-1])] if n % self.slide == 0 else []
        return [n, recent], out


class AdjacentHitsStep(KeyedStep):
    """Output (key, first ts, last ts) whenever the key's last ``n`` rows are all hits (``hit_col``
    true), optionally only when they span less than ``within_ms``; matches overlap."""

    def __init__(self, key: str, ts_col: str, hit_col: str, n: int, within_ms: int | None = None):
        self.key, self.ts_col, self.hit_col, self.n, self.within_ms = key, ts_col, hit_col, n, within_ms

    def start(self):
        return []

    def step(self, state, row):
        recent = (state + [[bool(row[self.hit_col]), row[self.ts_col]]])[-self.n:]
        out = []
        if len(recent) == self.n and all(hit for hit, _ in recent):
            first, last = recent[0][1], recent[-1][1]
            if self.within_ms is None or last - first < self.within_ms:
                out.append((row[self.key], first, last))
        return recent, out


class PreviousPairStep(KeyedStep):
    """Output (key, previous value, value, previous ts, ts) for every row after the key's first."""

    def __init__(self, key: str, ts_col: str, value_col: str):
        self.key, self.ts_col, self.value_col = key, ts_col, value_col

    def start(self):
        return None

    def step(self, state, row):
        out = [] if state is None else [(row[self.key], state[0], row[self.value_col], state[1], row[self.ts_col])]
        return [row[self.value_col], row[self.ts_col]], out


class StateMachineStep(KeyedStep):
    """Output (key, tie, ts) whenever the transition table puts the key in the accepting state."""

    def __init__(self, key: str, ts_col: str, tie_col: str, input_col: str, table: dict,
                 start_state: str = "start", accept_state: str = "alert"):
        self.key, self.ts_col, self.tie_col, self.input_col = key, ts_col, tie_col, input_col
        self.table = {f"{a}\u0000{b}": c for (a, b), c in table.items()}
        self.start_state, self.accept_state = start_state, accept_state

    def start(self):
        return self.start_state

    def step(self, state, row):
        value = row[self.input_col]
        state = self.table.get(f"{state}\u0000{value}", self.start_state) if value is not None else self.start_state
        out = [(row[self.key], row[self.tie_col], row[self.ts_col])] if state == self.accept_state else []
        return state, out


class OrderedScanProcessor(StatefulProcessor):
    """Buffers rows per bucket, releases them at the watermark and applies a :class:`KeyedStep`."""

    def __init__(self, step: KeyedStep, key: str, ts_col: str, tie_col: str, columns: list[str],
                 output: T.StructType):
        self.stepper, self.key, self.ts_col, self.tie_col = step, key, ts_col, tie_col
        self.columns, self.output = columns, output

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("scan", "pending string, timer long")
        self.rows = handle.getMapState("rows", "slot long, part long", "rows string")

    def _load(self):
        """``slots`` has the number of parts and the earliest time per slot, ``keys`` the state per key."""
        if not self.state.exists():
            return {"slots": {}, "keys": {}}, None
        pending, timer = self.state.get()
        return json.loads(pending), (None if timer is None or pd.isna(timer) else int(timer))

    def _keep(self, pending: dict, rows: Iterable[list]) -> None:
        ts_i, slots = self.columns.index(self.ts_col), defaultdict(list)
        for r in rows:
            slots[r[ts_i] // SLOT_MS].append(r)
        for slot, some in slots.items():
            parts, earliest = pending["slots"].get(str(slot), (0, some[0][ts_i]))
            self.rows.updateValue((slot, parts), (json.dumps(some),))
            pending["slots"][str(slot)] = parts + 1, min(earliest, min(r[ts_i] for r in some))

    def _released(self, pending: dict, watermark: int) -> Iterator[list[list]]:
        """The rows up to the watermark, slot by slot."""
        ts_i = self.columns.index(self.ts_col)
        for slot in sorted(int(slot) for slot, (_, earliest) in pending["slots"].items() if earliest <= watermark):
            parts, _ = pending["slots"].pop(str(slot))
            rows = []
            for part in range(parts):
                rows += json.loads(self.rows.getValue((slot, part))[0])
                self.rows.removeKey((slot, part))
            if (slot + 1) * SLOT_MS > watermark:
                self._keep(pending, [r for r in rows if r[ts_i] > watermark])
                rows = [r for r in rows if r[ts_i] <= watermark]
            yield rows

    def _release(self, pending: dict, watermark: int) -> Iterator[tuple]:
        ts_i, tie_i, key_i = (self.columns.index(c) for c in (self.ts_col, self.tie_col, self.key))
        states = pending["keys"]
        for ready in self._released(pending, watermark):
            ready.sort(key=lambda r: (r[key_i], r[ts_i], r[tie_i]))
            for key, rows in groupby(ready, key=lambda r: r[key_i]):
                k = json.dumps(key)
                state = states[k] if k in states else self.stepper.start()
                for r in rows:
                    state, produced = self.stepper.step(state, dict(zip(self.columns, r)))
                    yield from produced
                states[k] = state
        for k, state in states.items():
            due = self.stepper.due(state)
            if due is not None and due <= watermark:
                states[k], produced = self.stepper.fire(json.loads(k), state)
                yield from produced

    def _advance(self, pending: dict, timer, watermark: int) -> Iterator[pd.DataFrame]:
        out = []
        for row in self._release(pending, watermark) if watermark > 0 else ():
            out.append(row)
            if len(out) >= CHUNK_ROWS:
                yield pd.DataFrame(out, columns=self.output.fieldNames())
                out = []
        times = [earliest for _, earliest in pending["slots"].values()]
        times += [due for due in map(self.stepper.due, pending["keys"].values()) if due is not None]
        due = min(times, default=None)
        if due != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if due is not None:
                self.handle.registerTimer(due)
        self.state.update((json.dumps(pending), due))
        if out:
            yield pd.DataFrame(out, columns=self.output.fieldNames())

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pending, timer = self._load()
        taken = []
        for pdf in rows:
            taken.extend(map(list, zip(*(_plain(pdf[c]) for c in self.columns))))
            if len(taken) >= CHUNK_ROWS:
                self._keep(pending, taken)
                taken = []
        self._keep(pending, taken)
        yield from self._advance(pending, timer, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        pending, _ = self._load()
        yield from self._advance(pending, None, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def _plain(column: pd.Series) -> list:
    """JSON-friendly Python values of a pandas column."""
    return (column.astype(object).where(column.notna(), None) if column.hasnans else column).tolist()


def ordered_scan(stream: DataFrame, step: KeyedStep, key: str, ts_col: str, tie_col: str, columns: list[str],
                 output: T.StructType, max_delay: str, buckets: int = 256) -> DataFrame:
    """Apply ``step`` to every key's rows in (ts, tie) order once the watermark has passed them.

    ``ts_col`` is epoch milliseconds; rows more than ``max_delay`` behind the newest row are late
    and dropped by the watermark, so it must cover the latest arrival that may count.  Keys are spread over ``buckets`` state keys.
    """
    ship_package(stream.sparkSession)
    timed = (stream.select(F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket"), *columns)
                   .withColumn("_event_time", F.timestamp_millis(ts_col))
                   .withWatermark("_event_time", max_delay))
    processor = OrderedScanProcessor(step, key, ts_col, tie_col, columns, output)
    return timed.groupBy("_bucket").transformWithStateInPandas(processor, output, "Append", "EventTime")


def write_scan_results(results: DataFrame, path: str, checkpoint: str) -> int:
    """Append an ordered scan's output rows to a Parquet table (exactly once via the file sink log).

    Returns the number of rows dropped as late.
    """
    from rillflow.streaming.sinks import run_until_done, state_partitions, use_rocksdb_state

    use_rocksdb_state(results.sparkSession)
    with state_partitions(results.sparkSession):
        query = (results.writeStream.format("parquet").option("path", path)
                        .option("checkpointLocation", checkpoint).outputMode("append")
                        .trigger(availableNow=True).start())
    return run_until_done(query)


def write_rule_matches(pairs: DataFrame, read_rules: Callable[[], DataFrame], table: str, checkpoint: str) -> int:
    """Join each micro-batch of action pairs with the rules as ``read_rules`` finds them then, and write the matches.

    ``pairs`` needs user, prev_action, cur_action, prev_ts and cur_ts.  A batch that is run again after a
    restart replaces its earlier rows.
    """
    from rillflow.operators.joins import match_action_pairs, rule_in_force
    from rillflow.streaming.sinks import run_until_done, state_partitions, use_rocksdb_state, write_batch

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rules = rule_in_force(read_rules(), "valid_from", "rule_id")
        matched = match_action_pairs(batch, rules, "prev_action", "cur_action", F.timestamp_millis("cur_ts"))
        write_batch(matched.select("user", "rule_id", "prev_ts", "cur_ts"), table, batch_id)

    use_rocksdb_state(pairs.sparkSession)
    with state_partitions(pairs.sparkSession):
        query = (pairs.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
                      .trigger(availableNow=True).start())
    return run_until_done(query)
