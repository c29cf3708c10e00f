"""Strict parsing of decimal text into doubles.

A field is a number only if it is a plain decimal (optional sign, digits
with an optional fraction, optional exponent) and its value is finite.
Words such as NaN or inf, a decimal comma and dashes do not count. The
check does not depend on the session's ANSI setting.

Helpers return SQL text so that a parser with many fields is one parsed
expression rather than hundreds of separately built column objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Leading or trailing white space, carriage returns and tabs included.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"

# The largest finite double; NaN and the infinities fall outside the range.
MAX_DOUBLE = "1.7976931348623157E308D"


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def regex_quote(text: str) -> str:
    """A Java regular expression that matches ``text`` literally."""
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in text)


def strip_edges_sql(expr: str) -> str:
    """Remove leading and trailing white space, including tabs and CR."""
    return f"regexp_replace({expr}, {sql_string(EDGE_SPACE_PATTERN)}, '')"


def is_decimal_sql(expr: str) -> str:
    """TRUE when the text is a plain decimal number, FALSE otherwise."""
    return f"coalesce({expr} RLIKE {sql_string(DECIMAL_PATTERN)}, false)"


def is_finite_sql(expr: str) -> str:
    """TRUE when a double is neither NaN nor infinite (NULL is not)."""
    return f"coalesce({expr} BETWEEN -{MAX_DOUBLE} AND {MAX_DOUBLE}, false)"


def finite_double_sql(expr: str) -> str:
    """The text as a double when it is a finite plain decimal, else NULL."""
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN {is_decimal_sql(expr)} AND {is_finite_sql(value)} THEN {value} END"


def strip_edges(c: Column) -> Column:
    """Column form of ``strip_edges_sql``."""
    return F.regexp_replace(c, EDGE_SPACE_PATTERN, "")


def is_decimal(c: Column) -> Column:
    """Column form of the decimal check (NULL stays NULL)."""
    return c.rlike(DECIMAL_PATTERN)


def finite_double(c: Column) -> Column:
    """Column form of ``finite_double_sql``."""
    value = F.when(is_decimal(c), c.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
