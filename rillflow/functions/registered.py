"""Functions registered by name so that SQL queries can call them.

* ``string_hash(s)`` - 32-bit string hash, base 31 over UTF-16 code units, wrapping like a signed
  int (the hash used by JVM strings).  A SQL function, so it runs on the JVM.
* ``split_url(url)`` - table function splitting a URL at every '?' into (word, len) rows, trailing
  empty pieces dropped.  A SQL table function, usable with ``LATERAL``.
* ``weighted_avg(value, weight)`` - integer weighted mean.  The native form
  :func:`weighted_avg` is a partial aggregate; the registered SQL name is a grouped pandas
  aggregate for SQL callers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.columns import trunc_div
from rillflow.session import ship_package

# The hex text of a string's UTF-16 encoding is computed once and then cut into 4-digit units.
_HEX_UNITS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION utf16_hex_units(h STRING) RETURNS ARRAY<BIGINT>
RETURN CASE WHEN h IS NULL THEN NULL WHEN h = '' THEN ARRAY()
  ELSE transform(sequence(0, length(h) div 4 - 1), i -> CAST(conv(substr(h, i * 4 + 1, 4), 16, 10) AS BIGINT)) END
"""

_UTF16_UNITS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION utf16_units(s STRING) RETURNS ARRAY<BIGINT>
RETURN utf16_hex_units(hex(encode(s, 'UTF-16BE')))
"""

_STRING_HASH_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION string_hash(s STRING) RETURNS INT
RETURN CAST(
  (aggregate(utf16_units(s), 0L, (acc, u) -> pmod(acc * 31 + u, 4294967296L)) + 2147483648L)
    % 4294967296L - 2147483648L AS INT)
"""

_URL_PIECES_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION url_pieces(url STRING) RETURNS ARRAY<STRING>
RETURN CASE WHEN size(split(url, '[?]', -1)) <= 1 THEN split(url, '[?]', -1)
       WHEN array_position(reverse(transform(split(url, '[?]', -1), p -> p != '')), true) = 0 THEN ARRAY()
       ELSE slice(split(url, '[?]', -1), 1,
                  size(split(url, '[?]', -1))
                  - array_position(reverse(transform(split(url, '[?]', -1), p -> p != '')), true) + 1) END
"""

_SPLIT_URL_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION split_url(url STRING) RETURNS TABLE (word STRING, len INT)
RETURN SELECT piece AS word, length(piece) AS len FROM (SELECT explode(pieces) AS piece FROM (SELECT url_pieces(url) AS pieces))
"""


def register_string_hash(spark: SparkSession) -> None:
    """Register ``string_hash`` (and its helpers ``utf16_units``, ``utf16_hex_units``) for the session."""
    spark.sql(_HEX_UNITS_SQL)
    spark.sql(_UTF16_UNITS_SQL)
    spark.sql(_STRING_HASH_SQL)


def register_split_url(spark: SparkSession) -> None:
    """Register the ``split_url`` table function and the ``url_pieces`` array function for the session.

    A join with ``LATERAL split_url(url)`` scans the table twice; over large tables explode
    ``url_pieces(url)`` instead, which gives the same words row by row.
    """
    spark.sql(_URL_PIECES_SQL)
    spark.sql(_SPLIT_URL_SQL)


def weighted_avg(value: Column | str, weight: Column | str) -> Column:
    """Integer weighted mean: sum(value * weight) div sum(weight), exact, null when weights sum to 0.

    Both sums are decimal(38,0) partial aggregates, so a large group never sits in one task.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    num = F.sum(v.cast("decimal(38,0)") * w.cast("decimal(38,0)"))
    den = F.sum(w.cast("decimal(38,0)"))
    return trunc_div(num, F.nullif(den, F.lit(0).cast("decimal(38,0)"))).cast("bigint")


def _weighted_avg_pandas(value: pd.Series, weight: pd.Series) -> int:
    keep = value.notna() & weight.notna()
    v = [int(x) for x in value[keep]]
    w = [int(x) for x in weight[keep]]
    den = sum(w)
    if den == 0:
        return None
    num = sum(a * b for a, b in zip(v, w))
    q = abs(num) // abs(den)
    return q if (num >= 0) == (den > 0) else -q


def register_weighted_avg(spark: SparkSession) -> None:
    """Register ``weighted_avg(value, weight)`` as a SQL aggregate (grouped pandas UDF)."""
    ship_package(spark)
    udaf = F.pandas_udf(_weighted_avg_pandas, "bigint")
    spark.udf.register("weighted_avg", udaf)


def register_all(spark: SparkSession) -> None:
    """Register every named function of the library for the session."""
    register_string_hash(spark)
    register_split_url(spark)
    register_weighted_avg(spark)
