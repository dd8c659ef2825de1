"""Per-click jobs: projections, filters, routing, string and time functions, registered functions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import columns as C
from rillflow.functions import registered
from rillflow.operators import routing
from rillflow.session import run_folder
from rillflow.sources.tables import read_table


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_hits")


# ---------------------------------------------------------------- string and time functions

def string_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control-trimmed and lower-cased user, 'login' substring test and URL length of every click."""
    return _hits(spark, tables_dir).select(
        "seq",
        C.control_trim("user").alias("user_trim"),
        F.lower("user").alias("user_lower"),
        F.col("url").contains("login").alias("has_login"),
        F.length("url").alias("url_len"))


STRING_FUNCTIONS_SQL = r"""
SELECT seq,
       regexp_replace("user", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_trim,
       lower("user") AS user_lower,
       contains(url, 'login') AS has_login,
       CAST(length(url) AS INTEGER) AS url_len
FROM page_hits
"""


def event_time_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every click as a timestamp truncated to whole seconds."""
    return _hits(spark, tables_dir).select("seq", "ts_ms", C.seconds_timestamp("ts_ms").alias("et"))


EVENT_TIME_COLUMN_SQL = """
SELECT seq, ts_ms, make_timestamp(CAST(trunc(ts_ms / 1000) AS BIGINT) * 1000000) AS et FROM page_hits
"""


def integer_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user and 10 s bucket, with the bucket's truncated mean time, all by integer division."""
    hits = _hits(spark, tables_dir).where(F.col("user").isNotNull())
    bucketed = hits.withColumn("bucket_start", C.trunc_div("ts_ms", F.lit(10_000)) * F.lit(10_000))
    return bucketed.groupBy("user", "bucket_start").agg(
        F.count(F.lit(1)).alias("cnt"),
        C.trunc_div(C.exact_sum("ts_ms"), F.count(F.lit(1))).cast("bigint").alias("avg_ts"))


INTEGER_BUCKETS_SQL = """
SELECT "user", CAST(trunc(ts_ms / 10000) AS BIGINT) * 10000 AS bucket_start, count(*) AS cnt,
       CAST(sum(CAST(ts_ms AS HUGEINT)) // count(*) AS BIGINT) AS avg_ts
FROM page_hits WHERE "user" IS NOT NULL GROUP BY 1, 2
"""


def format_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click rendered as an ``Event(user,url,ts)`` text line."""
    return _hits(spark, tables_dir).select("seq", C.event_text("user", "url", "ts_ms").alias("text"))


FORMAT_RECORDS_SQL = """
SELECT seq, 'Event(' || coalesce("user", 'null') || ',' || coalesce(url, 'null') || ','
            || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ')' AS text
FROM page_hits
"""


def url_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page path of every click: the URL without its query string."""
    return _hits(spark, tables_dir).select("seq", "url", C.url_path("url").alias("path"))


URL_PATH_SQL = """
SELECT seq, url, CASE WHEN url IS NULL THEN NULL ELSE split_part(url, '?', 1) END AS path FROM page_hits
"""


def url_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action name of every click, such as 'login' for './login'."""
    return _hits(spark, tables_dir).select("seq", "url", C.url_action("url").alias("action"))


# ---------------------------------------------------------------- registered functions

def udf_string_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with the 32-bit string hash of its user, through the registered SQL function."""
    registered.register_string_hash(spark)
    return _hits(spark, tables_dir).select("seq", "user", F.call_function("string_hash", F.col("user")).alias("hash"))


def udtf_split_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click with the (word, len) rows of its URL split at '?'; ``split_url`` stays registered for SQL callers."""
    registered.register_split_url(spark)
    pieces = F.call_function("url_pieces", F.col("url")).alias("pieces")
    return (_hits(spark, tables_dir).where(F.col("url").isNotNull()).select("seq", "user", "url", pieces)
            .select("seq", "user", "url", F.explode("pieces").alias("word")).withColumn("len", F.length("word")))


def udaf_weighted_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's integer weighted mean of click times, with weight 1 per click; ``weighted_avg`` stays
    registered for SQL callers."""
    registered.register_weighted_avg(spark)
    hits = _hits(spark, tables_dir).where(F.col("user").isNotNull())
    return hits.groupBy("user").agg(registered.weighted_avg(F.col("ts_ms"), F.lit(1)).alias("wavg"))


UDAF_WEIGHTED_AVERAGE_SQL = """
SELECT "user", CAST(sum(CAST(ts_ms AS HUGEINT)) // count(*) AS BIGINT) AS wavg
FROM page_hits WHERE "user" IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- projections and filters

def project_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click mapped to a (user, 1) pair."""
    return _hits(spark, tables_dir).select("user", F.lit(1).alias("one"))


PROJECT_PAIRS_SQL = """SELECT "user", CAST(1 AS INTEGER) AS one FROM page_hits"""


def filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks whose URL contains 'login', 'pay' or 'buy' (case-sensitive)."""
    hits = _hits(spark, tables_dir)
    return hits.where(C.contains_any("url", ["login", "pay", "buy"])).select("seq", "user", "url", "ts_ms")


FILTER_EVENTS_SQL = """
SELECT seq, "user", url, ts_ms FROM page_hits
WHERE contains(url, 'login') OR contains(url, 'pay') OR contains(url, 'buy')
"""


def emit_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per click: its user at position 0, then its URL at position 1."""
    return _hits(spark, tables_dir).select("seq", F.posexplode(F.array("user", "url")).alias("pos", "value"))


EMIT_FIELDS_SQL = """
SELECT seq, CAST(0 AS INTEGER) AS pos, "user" AS value FROM page_hits
UNION ALL SELECT seq, CAST(1 AS INTEGER), url FROM page_hits
"""


def select_user_expr(clicks: DataFrame, user: str) -> DataFrame:
    """One user's clicks (exact match on user), in the expression API."""
    return clicks.where(F.col("user") == F.lit(user)).select("user", "url", "ts_ms")


def select_user_sql(spark: SparkSession, clicks: DataFrame, user: str) -> DataFrame:
    """One user's clicks (exact match on user), in SQL over a temporary view."""
    clicks.createOrReplaceTempView("rillflow_clicks")
    return spark.sql("SELECT user, url, ts_ms FROM rillflow_clicks WHERE user = :u", args={"u": user})


def select_where(spark: SparkSession, tables_dir: str, user: str = "guest") -> DataFrame:
    """The clicks of one user (exact match), written in SQL; :func:`select_user_expr` is the same
    query in the expression API and returns the same rows."""
    return select_user_sql(spark, _hits(spark, tables_dir), user)


SELECT_WHERE_SQL = """SELECT "user", url, ts_ms FROM page_hits WHERE "user" = 'guest'"""


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user (null users form one group) the number of clicks that carry a URL."""
    hits = _hits(spark, tables_dir)
    return hits.groupBy(F.col("user").alias("uid")).agg(F.count("url").alias("cnt"))


GROUP_COUNT_SQL = """SELECT "user" AS uid, count(url) AS cnt FROM page_hits GROUP BY 1"""


# ---------------------------------------------------------------- code table

def code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user with its numeric code and the code's canonical name."""
    users = _hits(spark, tables_dir).where(F.col("user").isNotNull()).select("user").distinct()
    coded = users.withColumn("code", C.code_of("user"))
    return coded.withColumn("name", C.name_of("code"))


CODE_LOOKUP_SQL = """
WITH u AS (SELECT DISTINCT "user" FROM page_hits WHERE "user" IS NOT NULL),
c AS (SELECT "user", CASE lower(trim("user", ' ')) WHEN 'guest' THEN 1 WHEN 'probe-bot' THEN 2
                                                   WHEN 'qa_tester' THEN 3 END::BIGINT AS code FROM u)
SELECT "user", code, CASE code WHEN 1 THEN 'guest' WHEN 2 THEN 'probe-bot' WHEN 3 THEN 'qa_tester' END AS name FROM c
"""


def connect_co_map(clicks: DataFrame, codes: DataFrame, code_col: str = "code") -> DataFrame:
    """Merge clicks and a stream of numeric user codes into one (name, code, side) shape.

    Clicks with a user keep their name and get its code; each code gets its name from the table.
    """
    click_side = clicks.where(F.col("user").isNotNull()).select(
        F.col("user").alias("name"), C.code_of("user").alias("code"), F.lit("click").alias("side"))
    code_side = codes.select(C.name_of(code_col).alias("name"), F.col(code_col).cast("bigint").alias("code"),
                             F.lit("code").alias("side"))
    return click_side.unionByName(code_side)


# ---------------------------------------------------------------- routing

def split_by_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three branches of the clicks from independent predicates (gaps and overlaps allowed)."""
    return routing.branches(_hits(spark, tables_dir), {
        "a": F.col("user") == "guest",
        "b": F.lower("user") == "probe-bot",
        "rest": ~F.lower("user").isin("guest", "probe-bot"),
    }).select("branch", "seq", "user", "url", "ts_ms")


SPLIT_BY_FILTER_SQL = """
SELECT 'a' AS branch, seq, "user", url, ts_ms FROM page_hits WHERE "user" = 'guest'
UNION ALL SELECT 'b', seq, "user", url, ts_ms FROM page_hits WHERE lower("user") = 'probe-bot'
UNION ALL SELECT 'rest', seq, "user", url, ts_ms FROM page_hits WHERE lower("user") NOT IN ('guest', 'probe-bot')
"""


def side_output_routes(df: DataFrame) -> DataFrame:
    """Route every click to exactly one output by lower-cased user: 'side_a', 'side_b' or 'main'."""
    lowered = F.lower("user")
    route = (F.when(lowered == "guest", F.lit("side_a"))
              .when(lowered == "probe-bot", F.lit("side_b"))
              .otherwise(F.lit("main")))
    return df.withColumn("route", route)


def side_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every click to one output: 'side_a' and 'side_b' keep user, url and ts_ms, 'main' keeps
    user and url.  Each route is written to its own sink in one pass; the sinks are read back."""
    routed = side_output_routes(_hits(spark, tables_dir))
    out = run_folder(spark, "side_outputs")
    sinks = {"side_a": (os.path.join(out, "side_a"), ["user", "url", "ts_ms"]),
             "side_b": (os.path.join(out, "side_b"), ["user", "url", "ts_ms"]),
             "main": (os.path.join(out, "main"), ["user", "url"])}
    routing.write_routes(routed, "route", sinks)
    parts = []
    for route, (path, _columns) in sinks.items():
        back = spark.read.parquet(path)
        ts = F.col("ts_ms") if "ts_ms" in back.columns else F.lit(None).cast("bigint")
        parts.append(back.select(F.lit(route).alias("route"), "user", "url", ts.alias("ts_ms")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


SIDE_OUTPUTS_SQL = """
SELECT CASE WHEN lower("user") = 'guest' THEN 'side_a' WHEN lower("user") = 'probe-bot' THEN 'side_b'
            ELSE 'main' END AS route, "user", url,
       CASE WHEN lower("user") IN ('guest', 'probe-bot') THEN ts_ms END AS ts_ms
FROM page_hits
"""


def routed_shards(df: DataFrame) -> DataFrame:
    """Shard by a fixed user rule: 'guest' 0, 'probe-bot' 1, 'qa_tester' 2, everyone else 3."""
    user = F.col("user")
    shard = (F.when(user == "guest", F.lit(0)).when(user == "probe-bot", F.lit(1))
              .when(user == "qa_tester", F.lit(2)).otherwise(F.lit(3)))
    return df.withColumn("shard", shard.cast("int"))


URL_ACTION_SQL = """
WITH p AS (SELECT seq, url, string_split_regex(url, '.\\/') AS parts FROM page_hits)
SELECT seq, url, CASE WHEN len(list_filter(parts[2:], lambda x: x <> '')) > 0 THEN parts[2] END AS action FROM p
"""

UDTF_SPLIT_URL_SQL = """
WITH s AS (SELECT seq, "user", url, string_split(url, '?') AS f FROM page_hits WHERE url IS NOT NULL),
k AS (SELECT *, CASE WHEN len(f) <= 1 THEN len(f)
                     ELSE list_max(list_transform(f, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)) END AS keep FROM s)
SELECT seq, "user", url, unnest(f[1:keep]) AS word, CAST(length(unnest(f[1:keep])) AS INTEGER) AS len FROM k
"""

UDF_STRING_HASH_SQL = """
SELECT seq, "user", CASE WHEN "user" IS NULL THEN NULL WHEN "user" = '' THEN 0 ELSE CAST(
  ((list_reduce(list_prepend(0::BIGINT, list_transform(string_split("user", ''), lambda ch: unicode(ch)::BIGINT)),
     lambda acc, c: CASE WHEN c < 65536 THEN (acc * 31 + c) % 4294967296
                         ELSE (((acc * 31 + 55296 + ((c - 65536) >> 10)) % 4294967296) * 31
                               + 56320 + ((c - 65536) & 1023)) % 4294967296 END)
    + 2147483648) % 4294967296 - 2147483648) AS INTEGER) END AS hash
FROM page_hits
"""
