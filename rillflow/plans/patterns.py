"""Event-sequence detection: repeated failed logins, unpaid orders and a login state machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import lateness as L
from rillflow.operators import sequences as S
from rillflow.sources.tables import read_table



def _failure() -> F.Column:
    """A failed attempt: status exactly 'fail'; other spellings and null are not failures."""
    return F.col("status") == "fail"

_ORDER_DEADLINE_MS = 900_000


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_attempts")


def login_fail_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every three strictly consecutive failed logins of a user, one stage per attempt."""
    m = S.adjacent_stage_matches(_attempts(spark, tables_dir), "user_id", "ts_ms", "attempt_id",
                                 [_failure(), _failure(), _failure()])
    return m.select("user_id", F.col("stage_0_ts").alias("first_ts"), F.col("stage_1_ts").alias("second_ts"),
                    F.col("stage_2_ts").alias("third_ts"))


_FAIL_RUNS_SQL = """
WITH o AS (SELECT user_id, ts_ms, coalesce(status = 'fail', false) AS f,
                  lag(ts_ms, 1) OVER w AS t1, lag(ts_ms, 2) OVER w AS t2,
                  lag(coalesce(status = 'fail', false), 1) OVER w AS f1,
                  lag(coalesce(status = 'fail', false), 2) OVER w AS f2
           FROM {source} WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, attempt_id))
"""

LOGIN_FAIL_STRICT_SQL = _FAIL_RUNS_SQL.format(source="login_attempts") + """
SELECT user_id, t2 AS first_ts, t1 AS second_ts, ts_ms AS third_ts FROM o WHERE f AND f1 AND f2
"""


def login_fail_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same three-failure detection as one stage repeated three times; matches are time lists."""
    m = S.adjacent_matches(_attempts(spark, tables_dir), "user_id", "ts_ms", "attempt_id", _failure(), 3)
    return m.select("user_id", F.col("times").alias("fail_ts"))


LOGIN_FAIL_REPEAT_SQL = _FAIL_RUNS_SQL.format(source="login_attempts") + """
SELECT user_id, [t2, t1, ts_ms] AS fail_ts FROM o WHERE f AND f1 AND f2
"""


def accepted_attempts(attempts: DataFrame, disorder_ms: int) -> DataFrame:
    """Drop attempts more than ``disorder_ms`` behind the largest time of earlier arrivals."""
    marked = L.with_arrival_watermark(attempts, "ts_ms", "received_ts", delay_ms=disorder_ms)
    return marked.where(F.col("watermark_ms").isNull() | (F.col("ts_ms") >= F.col("watermark_ms"))).drop("watermark_ms")


def login_fail_within(spark: SparkSession, tables_dir: str, disorder_ms: int = 3_000,
                      within_ms: int = 10_000) -> DataFrame:
    """Three consecutive failed logins of a user within 10 s, ignoring attempts over 3 s late."""
    attempts = accepted_attempts(_attempts(spark, tables_dir), disorder_ms)
    m = S.adjacent_matches(attempts, "user_id", "ts_ms", "attempt_id", _failure(), 3, within_ms=within_ms)
    return m.select("user_id", "first_ts", "last_ts")


_ACCEPTED_SQL = """
WITH a AS (SELECT epoch_us(received_ts) AS arr, max(ts_ms) AS amax FROM login_attempts GROUP BY 1),
p AS (SELECT arr, max(amax) OVER (ORDER BY arr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmax FROM a),
accepted AS (SELECT l.* FROM login_attempts l JOIN p ON epoch_us(l.received_ts) = p.arr
             WHERE p.pmax IS NULL OR l.ts_ms >= p.pmax - 3000),
"""

LOGIN_FAIL_WITHIN_SQL = _ACCEPTED_SQL + _FAIL_RUNS_SQL.format(source="accepted").replace("WITH o AS", "o AS") + """
SELECT user_id, t2 AS first_ts, ts_ms AS last_ts FROM o WHERE f AND f1 AND f2 AND ts_ms - t2 < 10000
"""


def _order_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, "order_events")
    return S.followed_by(events, "order_id", "ts_ms", "event_id",
                         F.col("event_type") == "create", F.col("event_type") == "pay", _ORDER_DEADLINE_MS)


def order_pay_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order creation paired with the order's first later payment within 15 minutes."""
    m = _order_matches(spark, tables_dir).where("matched")
    return m.select("order_id", "user_id", F.col("ts_ms").alias("create_ts"), F.col("end_ts").alias("pay_ts"))


_ORDERS_SQL = """
WITH o AS (SELECT *, min(CASE WHEN event_type = 'pay' THEN ts_ms END) OVER (
             PARTITION BY order_id ORDER BY ts_ms DESC, event_id DESC
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pay_ts
           FROM order_events),
c AS (SELECT order_id, user_id, ts_ms AS create_ts, pay_ts,
             coalesce(pay_ts - ts_ms < 900000, false) AS paid FROM o WHERE event_type = 'create')
"""

ORDER_PAY_MATCH_SQL = _ORDERS_SQL + "SELECT order_id, user_id, create_ts, pay_ts FROM c WHERE paid"


def order_pay_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order creation not paid within 15 minutes, with its deadline."""
    m = _order_matches(spark, tables_dir).where(~F.col("matched"))
    return m.select("order_id", "user_id", F.col("ts_ms").alias("create_ts"),
                    (F.col("ts_ms") + F.lit(_ORDER_DEADLINE_MS)).alias("deadline_ts"))


ORDER_PAY_TIMEOUTS_SQL = _ORDERS_SQL + """
SELECT order_id, user_id, create_ts, create_ts + 900000 AS deadline_ts FROM c WHERE NOT paid
"""


def login_state_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts whenever a user's login statuses drive the transition table into its accepting state."""
    attempts = _attempts(spark, tables_dir)
    transitions = read_table(spark, tables_dir, "fsm_transitions")
    alerts = S.run_state_machine(attempts, "user_id", "ts_ms", "attempt_id", "status", transitions)
    return alerts.select("user_id", "attempt_id", "ts_ms")


LOGIN_STATE_MACHINE_SQL = """
WITH RECURSIVE o AS (SELECT user_id, attempt_id, ts_ms, status,
                            row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, attempt_id) AS rn
                     FROM login_attempts),
t AS (SELECT DISTINCT from_state, "input", to_state FROM fsm_transitions),
run(user_id, rn, state) AS (
  SELECT user_id, 0::BIGINT, 'start' FROM o GROUP BY user_id
  UNION ALL
  SELECT r.user_id, o.rn, coalesce(t.to_state, 'start')
  FROM run r JOIN o ON o.user_id = r.user_id AND o.rn = r.rn + 1
  LEFT JOIN t ON t.from_state = r.state AND t."input" = o.status)
SELECT o.user_id, o.attempt_id, o.ts_ms FROM run JOIN o USING (user_id, rn) WHERE run.state = 'alert'
"""
