"""Reading the raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.schemas import RAW_DDL, raw_schema
from tessera.sources.position import POSITION, with_source_position


def table_path(root: str, name: str) -> str:
    """``<root>/<name>.parquet`` (a file or a folder of part files)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *, position: bool = False,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``.

    Raw tables are read with their declared schema.  ``position`` adds the
    0-based source position as ``_src_pos``; ``columns`` prunes the scan
    (the position survives pruning).
    """
    reader = spark.read
    if name in RAW_DDL:
        reader = reader.schema(raw_schema(name))
    df = reader.parquet(table_path(root, name))
    if position:
        df = with_source_position(df)
    if columns is not None:
        keep = list(columns) + ([POSITION] if position else [])
        df = df.select(*keep)
    return df


def read_raw(spark: SparkSession, root: str, names: list[str] | tuple[str, ...] | None = None,
             position: bool = False) -> dict[str, DataFrame]:
    """Bind the raw tables under ``root`` to their names."""
    return {n: read_table(spark, root, n, position=position) for n in (names or RAW_DDL)}

