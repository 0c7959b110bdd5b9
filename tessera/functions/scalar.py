"""Scalar column expressions.

All are compositions of built-in functions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.schemas import TIMESTAMP_TEXT_REGEX

# Two-decimal money is summed as this decimal so totals do not depend on the
# order rows are added in; the result is cast back to double.
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

EARTH_RADIUS_KM = 6371.0


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp_text(col: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text to a naive timestamp; null when it does not parse.

    The text is taken as wall-clock time: no session time zone is applied, so a
    time that does not exist in some zone (a daylight-saving gap) is kept as is.
    """
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_TEXT_REGEX), c.try_cast("timestamp_ntz"))


# Naive timestamps are handled with casts and interval arithmetic only:
# ``date_format`` and ``timestamp_diff`` pass through the session time zone and
# shift wall-clock times that fall in a daylight-saving gap of that zone.

def timestamp_text(col: str | Column) -> Column:
    """Naive timestamp to ``YYYY-MM-DD HH:MM:SS`` text (whole seconds)."""
    return F.substring(_c(col).cast("timestamp_ntz").cast("string"), 1, 19)


def month_text(col: str | Column) -> Column:
    """``YYYY-MM`` of a naive timestamp."""
    return F.substring(_c(col).cast("timestamp_ntz").cast("string"), 1, 7)


def day_text(col: str | Column) -> Column:
    """``YYYY-MM-DD`` of a naive timestamp."""
    return F.substring(_c(col).cast("timestamp_ntz").cast("string"), 1, 10)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds (as double), exact for naive timestamps in any session zone."""
    return (_c(end) - _c(start)).cast("interval second").cast("decimal(24,6)").cast("double")


def days_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in days of 86,400 seconds."""
    return seconds_between(start, end) / F.lit(86_400.0)


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a naive timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_micros(col: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a naive timestamp (wall-clock arithmetic)."""
    return ((_c(col) - epoch_ntz()).cast("interval second").cast("decimal(24,6)") * 1_000_000).cast("bigint")


def micros_to_ntz(col: str | Column) -> Column:
    """The naive timestamp ``col`` microseconds after 1970-01-01 00:00:00."""
    secs = (_c(col).cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(24,6)")
    return epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def product_volume(length: str | Column = "product_length_cm",
                   height: str | Column = "product_height_cm",
                   width: str | Column = "product_width_cm") -> Column:
    """Length x height x width as BIGINT; null if any factor is null."""
    return _c(length).cast("bigint") * _c(height).cast("bigint") * _c(width).cast("bigint")


def cents(col: str | Column) -> Column:
    """Money value as an exact two-decimal number."""
    return _c(col).cast(MONEY)


def haversine_km(lat1: str | Column, lng1: str | Column,
                 lat2: str | Column, lng2: str | Column) -> Column:
    """Great-circle distance in km between two points given in degrees; null if any of them is null."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lng2)) - F.radians(_c(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    half = F.sqrt(a)
    # ``least`` would skip a null and turn a missing place into one at the far side of the earth.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(half > 1, F.lit(1.0)).otherwise(half))


@F.pandas_udf(StringType())
def _fold(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        stripped = "".join(ch for ch in unicodedata.normalize("NFD", v)
                           if not unicodedata.category(ch).startswith("M"))
        return " ".join(stripped.lower().split())
    return values.map(one)


def fold_text(col: str | Column) -> Column:
    """Spelling-insensitive form of a place name.

    Unicode NFD decomposition with combining marks removed, lower case, runs of
    white space collapsed to one space, trimmed.  Spark SQL has no Unicode
    normalisation, so this is an Arrow-batched pandas UDF; apply it to distinct
    values, not to every row.
    """
    return _fold(_c(col))
