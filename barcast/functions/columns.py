"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_COLS = ("open", "high", "low", "close")
BAR_VALUE_COLS = ("open", "high", "low", "close", "adj_close", "volume")

# Characters kept by the lenient number cleaner: digits, point, minus, e, E.
NUMBER_CHARS_REGEX = r"[^0-9.eE\-]"
# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
PLAIN_NUMBER_REGEX = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Accepted date cell forms and their parse patterns.
DATE_FORMS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^\d{4}-\d{2}-\d{2} 00:00:00$", "yyyy-MM-dd HH:mm:ss"),
)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values (NULL included) pass through."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    c = col(c)
    bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(None).cast("double")).otherwise(c)


def strip_ws(c) -> Column:
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def clean_number(c) -> Column:
    """Keep only number characters, then read a finite double or NULL.

    ``$1,200.50`` gives 1200.5, ``(5)`` gives 5 (the sign is lost), ``n/a``
    and ``-`` give NULL.
    """
    kept = F.regexp_replace(col(c), NUMBER_CHARS_REGEX, "")
    return finite_or_null(kept.try_cast("double"))


def coerce_number(c) -> Column:
    """A plain decimal number (after trimming white space) as a double, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_NUMBER_REGEX), finite_or_null(s.try_cast("double")))


def parse_day(c) -> Column:
    """Lenient date parse: the accepted forms that name a real calendar day.

    Returns ``timestamp_ntz`` at midnight, NULL for anything else.
    """
    s = strip_ws(c)
    out = F.lit(None).cast("timestamp_ntz")
    for pattern, fmt in reversed(DATE_FORMS):
        parsed = F.try_to_timestamp(s, F.lit(fmt)).cast("date").cast("timestamp_ntz")
        out = F.when(s.rlike(pattern), parsed).otherwise(out)
    return out


def to_midnight(c) -> Column:
    """Calendar day of a timestamp as ``timestamp_ntz`` at midnight."""
    return F.to_date(col(c)).cast("timestamp_ntz")
