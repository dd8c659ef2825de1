"""Native column expressions shared by the jobs.

Everything here is a ``Column`` built from Spark's built-in functions, so it runs inside
whole-stage code generation on the JVM and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters removed by a "control trim": every code point from U+0000 to U+0020.  \z is the very end
# of the text; $ would also match before a final line terminator such as U+0085.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Fixed user-code table of the click feeds: name -> numeric code.
USER_CODES = {"guest": 1, "probe-bot": 2, "qa_tester": 3}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def control_trim(c: ColumnOrName) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces, tabs, CR, control bytes).

    U+00A0 and other Unicode spaces stay.  Null stays null.
    """
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def split_drop_trailing(c: ColumnOrName, pattern: str) -> Column:
    """Split at every match of ``pattern`` and drop trailing empty pieces.

    A string without a match gives itself as the only piece (so ``''`` gives ``['']``); a string
    made only of separators gives ``[]``.  Spark's own ``split`` keeps trailing empty pieces.
    """
    parts = F.split(_col(c), pattern, -1)
    # 1-based position, counted from the end, of the last non-empty piece (0 when all are empty)
    from_end = F.array_position(F.reverse(F.transform(parts, lambda p: p != F.lit(""))), True)
    keep = F.size(parts) - from_end + F.lit(1)
    return (F.when(F.size(parts) <= 1, parts)
            .when(from_end == 0, F.array().cast("array<string>"))
            .otherwise(F.slice(parts, 1, keep)))


def url_path(url: ColumnOrName) -> Column:
    """The URL up to, not including, its first '?'; the whole URL when it has none."""
    return F.substring_index(_col(url), "?", 1)


def url_action(url: ColumnOrName) -> Column:
    """The second piece of the URL split at the pattern './' (any character, then '/').

    './login' gives 'login'; null when there is no second piece.  The dot matches every character,
    line terminators included.
    """
    return F.get(split_drop_trailing(url, "(?s)./"), 1)


def contains_any(c: ColumnOrName, needles: list[str]) -> Column:
    """Case-sensitive substring test against several needles; null input gives null."""
    col = _col(c)
    cond = None
    for needle in needles:
        term = col.contains(needle)
        cond = term if cond is None else (cond | term)
    return cond


def code_of(name: ColumnOrName) -> Column:
    """Numeric code of a user name (trimmed of spaces, lower-cased); null when unknown."""
    lookup = F.create_map(*[x for k, v in USER_CODES.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
    return F.try_element_at(lookup, F.lower(F.trim(_col(name))))


def name_of(code: ColumnOrName) -> Column:
    """User name for a numeric code; null for codes outside the table."""
    lookup = F.create_map(*[x for k, v in USER_CODES.items() for x in (F.lit(v).cast("bigint"), F.lit(k))])
    return F.try_element_at(lookup, _col(code).cast("bigint"))


def event_text(user: ColumnOrName, url: ColumnOrName, ts_ms: ColumnOrName) -> Column:
    """Render a click as ``Event(user,url,ts)``; null fields are written as ``null``."""
    def field(c):
        return F.coalesce(_col(c).cast("string"), F.lit("null"))
    return F.concat(F.lit("Event("), field(user), F.lit(","), field(url), F.lit(","), field(ts_ms), F.lit(")"))


def seconds_timestamp(ts_ms: ColumnOrName) -> Column:
    """UTC timestamp of ``ts_ms div 1000`` whole seconds (milliseconds dropped, toward zero)."""
    return F.timestamp_seconds(trunc_div(ts_ms, F.lit(1000)))


def millis_timestamp(ts_ms: ColumnOrName) -> Column:
    """UTC timestamp of epoch milliseconds."""
    return F.timestamp_millis(_col(ts_ms))


def epoch_millis(ts: ColumnOrName) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(_col(ts))


def floor_start(ts_ms: ColumnOrName, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` that holds ``ts_ms`` (floored)."""
    t = _col(ts_ms)
    return t - F.pmod(t, F.lit(size_ms))


def trunc_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer division truncating toward zero (SQL ``div``); exact for decimal operands."""
    return F.call_function("div", _col(a), _col(b))


def floor_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer division rounding toward minus infinity; exact for decimal operands."""
    q = trunc_div(a, b)
    adjust = (F.pmod(_col(a), _col(b)) != 0) & ((_col(a) < 0) != (_col(b) < 0))
    return F.when(adjust, q - 1).otherwise(q)


def floor_div_by(a: ColumnOrName, n: int) -> Column:
    """Floor of ``a / n`` for a positive integer constant ``n``: ``(a - pmod(a, n)) div n``."""
    if n <= 0:
        raise ValueError("n must be positive")
    return trunc_div(_col(a) - F.pmod(_col(a), F.lit(n)), F.lit(n))


def exact_sum(c: ColumnOrName) -> Column:
    """Sum of a bigint column in decimal(38,0), which cannot overflow where a long sum would."""
    return F.sum(_col(c).cast("decimal(38,0)"))
