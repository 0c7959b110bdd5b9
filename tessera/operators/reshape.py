"""Folding several columns into one long (name, value) column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_columns(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
                  name: str = "column_name", value: str = "value",
                  as_type: str | None = None) -> DataFrame:
    """Unpivot ``columns`` into ``(ids..., name, value)`` rows, dropping null values.

    ``as_type`` casts every value to one type first (needed when the columns
    differ in type).
    """
    src = df
    if as_type:
        src = df.select(*ids, *[F.col(c).cast(as_type).alias(c) for c in columns])
    return (src.unpivot(list(ids), list(columns), name, value)
            .where(F.col(value).isNotNull()))
