"""Distinct rows, keep-first / keep-last per key, file-position surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.position import POSITION


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def distinct_rows(df: DataFrame, ignore: Sequence[str] = (POSITION,)) -> DataFrame:
    """Remove exact repeats over all columns except ``ignore`` (null equals null)."""
    return df.select(*[c for c in df.columns if c not in ignore]).distinct()


def _pick(df: DataFrame, keys: str | Sequence[str], order: str, pick) -> DataFrame:
    keys = _names(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    # One aggregate per key: min/max of (position, row).  It is computed
    # partially on each map task before the shuffle, so a key holding a large
    # share of the rows is collapsed early instead of landing whole in one task.
    chosen = pick(F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])).alias("_kept")
    return df.groupBy(*keys).agg(chosen).select(*keys, "_kept.*").select(*df.columns)


def keep_first(df: DataFrame, keys: str | Sequence[str], order: str = POSITION) -> DataFrame:
    """One whole row per key: the one with the smallest ``order`` (first in file).

    A null key is a key of its own, as are null parts of a composite key.
    """
    return _pick(df, keys, order, F.min)


def keep_last(df: DataFrame, keys: str | Sequence[str], order: str = POSITION) -> DataFrame:
    """One whole row per key: the one with the largest ``order`` (last in file)."""
    return _pick(df, keys, order, F.max)


def assign_surrogate_key(df: DataFrame, key: str, order: str = POSITION) -> DataFrame:
    """Key = 0-based source position + 1, so rows removed earlier leave gaps."""
    return df.withColumn(key, (F.col(order) + F.lit(1)).cast("bigint"))
