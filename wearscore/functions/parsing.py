"""Column expressions that read loosely formatted text into typed values.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never fails a job under ANSI mode: unreadable input gives
NULL, and callers decide whether NULL means "missing" or "bad".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted reading times: a date, optionally a time after a space or 'T', and
# optionally a zone offset such as +02:00 (or Z), which is dropped without
# moving the clock.
READING_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}))?(?:[+-]\d{2}:\d{2}|Z)?$"
)

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# A calendar date written as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: Column | str) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def parse_reading_time(col: Column | str) -> Column:
    """Reading time as local ``timestamp_ntz``; NULL when not an accepted form.

    One regular-expression test checks the shape; the date and clock parts then
    sit at fixed positions. The date must be a real calendar date; a date alone
    means midnight.
    """
    text = _c(col)
    clock = F.when(F.substring(text, 11, 1).isin(" ", "T"), F.substring(text, 12, 8)).otherwise(
        F.lit("00:00:00")
    )
    normal = F.concat(F.substring(text, 1, 10), F.lit(" "), clock)
    return F.when(text.rlike(READING_TIME_PATTERN), normal.try_cast("timestamp_ntz"))


def is_number_text(col: Column | str) -> Column:
    """True when the trimmed text is a decimal number or 'NaN' in any case.

    Most numbers have no white space around them, so text is tested as it is first.
    """
    t = trimmed(col)
    return _c(col).rlike(DECIMAL_PATTERN) | t.rlike(DECIMAL_PATTERN) | (F.lower(t) == "nan")


def parse_number(col: Column | str) -> Column:
    """Trimmed decimal text as a double; NULL for NULL, 'NaN' or unreadable text."""
    c, t = _c(col), trimmed(col)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double")).when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def nan_to_null(col: Column | str) -> Column:
    """Turn a floating NaN into NULL, so aggregates skip it as pandas does."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def parse_iso_date(col: Column | str) -> Column:
    """A 'YYYY-MM-DD' text as a date; NULL when not of that form or not a real date."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


# ---- the same rules as SQL expression text ---------------------------------
# Large per-document expressions are written as SQL text and parsed once on
# the JVM side, instead of being assembled from thousands of Column calls.

def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TIME = sql_literal(READING_TIME_PATTERN)
_DECIMAL = sql_literal(DECIMAL_PATTERN)
_EDGE_SPACE = sql_literal(r"^\s+|\s+$")


def trimmed_sql(x: str) -> str:
    return f"regexp_replace({x}, {_EDGE_SPACE}, '')"


def reading_time_sql(x: str) -> str:
    """SQL text of :func:`parse_reading_time` applied to expression ``x``."""
    return (
        f"CASE WHEN {x} RLIKE {_TIME} THEN try_cast(concat(substring({x}, 1, 10), ' ', "
        f"CASE WHEN substring({x}, 11, 1) IN (' ', 'T') THEN substring({x}, 12, 8) ELSE '00:00:00' END) "
        f"AS TIMESTAMP_NTZ) END"
    )


def number_sql(x: str) -> str:
    """SQL text of :func:`parse_number` applied to expression ``x``."""
    t = trimmed_sql(x)
    return f"CASE WHEN {t} RLIKE {_DECIMAL} THEN try_cast({t} AS DOUBLE) END"


def is_number_sql(x: str) -> str:
    """SQL text of :func:`is_number_text` applied to expression ``x``."""
    t = trimmed_sql(x)
    return f"({t} RLIKE {_DECIMAL} OR lower({t}) = 'nan')"
