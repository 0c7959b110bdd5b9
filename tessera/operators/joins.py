"""Left-outer enrichment joins and value translation through a lookup table.

Join strategy is left to Catalyst and adaptive execution: a side whose
materialised size is under ``spark.sql.autoBroadcastJoinThreshold`` becomes a
broadcast at runtime, larger sides are shuffled on the key, and skewed key
partitions are split.  No side is broadcast on an unchecked assumption.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.dedup import keep_last
from tessera.sources.position import POSITION


def left_join(left: DataFrame, right: DataFrame, keys: str | Sequence[str],
              null_safe: bool = False, right_on: Sequence[str] | None = None) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on equal keys, keeping ``left``'s key columns.

    ``null_safe`` makes a null key match a null key.  ``right_on`` names the
    right-hand key columns when they differ from the left ones; they are
    dropped from the result either way.
    """
    lkeys = [keys] if isinstance(keys, str) else list(keys)
    rkeys = list(right_on) if right_on is not None else lkeys
    renamed = {k: f"_rk{i}_{k}" for i, k in enumerate(rkeys)}
    r = right.withColumnsRenamed(renamed)
    cond = None
    for lk, rk in zip(lkeys, rkeys):
        term = (F.col(lk).eqNullSafe(F.col(renamed[rk])) if null_safe
                else F.col(lk) == F.col(renamed[rk]))
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left").drop(*renamed.values())


def translate_values(df: DataFrame, column: str, lookup: DataFrame, key: str, value: str,
                     order: str = POSITION) -> DataFrame:
    """Replace whole values of ``column`` found as ``key`` in ``lookup`` by ``value``.

    Values with no exactly equal key, and nulls, pass through unchanged.  When a
    key appears more than once, its last row by ``order`` wins.
    """
    latest = keep_last(lookup.select(key, value, order), key, order)
    mapping = latest.select(F.col(key).alias("_tr_key"), F.col(value).alias("_tr_value"),
                            F.lit(True).alias("_tr_hit"))
    joined = df.join(mapping, F.col(column) == F.col("_tr_key"), "left")
    return (joined.withColumn(column, F.when(F.col("_tr_hit"), F.col("_tr_value"))
                              .otherwise(F.col(column)))
            .drop("_tr_key", "_tr_value", "_tr_hit"))
