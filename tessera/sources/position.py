"""Row position in the source files (the order rows were sent in).

Keep-first and keep-last deduplication and file-position surrogate keys all
depend on where a row sat in its file.  Parquet exposes each row's index in its
file through the hidden ``_metadata.row_index`` column, so no data has to be
numbered in a single task.  Formats without it number their records when they are
read.  For a table spread over several files the files are taken in path order and
each file's rows are offset by the row counts of the files before it: one small
aggregate with one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = "_src_pos"
# Where a row was read: its file, and a number that rises by one from row to row.
FILE, ROW = "_src_file", "_src_row"


def with_source_position(df: DataFrame, name: str = POSITION) -> DataFrame:
    """Add the 0-based position of each row over all files of a Parquet scan.

    ``df`` must be a file scan (it must still carry ``_metadata``); apply it
    before any projection.
    """
    row_index = F.col("_metadata.row_index")
    if len(df.inputFiles()) <= 1:
        return df.withColumn(name, row_index)
    return number_rows(df.withColumn(FILE, F.col("_metadata.file_path")).withColumn(ROW, row_index), name)


def number_rows(df: DataFrame, name: str = POSITION) -> DataFrame:
    """Replace ``FILE`` and ``ROW`` by the row's 0-based position over all files.

    ``ROW`` must rise by one from each row of a file to the next, from any start.
    """
    # One row per file: the file's row count, its first number and the rows of all earlier files.
    per_file = df.groupBy(FILE).agg(F.count(F.lit(1)).alias("_src_rows"), F.min(ROW).alias("_src_first"))
    earlier = Window.orderBy(FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        FILE, (F.coalesce(F.sum("_src_rows").over(earlier), F.lit(0)) - F.col("_src_first")).alias("_src_offset"))
    # With one row per file, the offsets are broadcast, and the table itself is not shuffled.
    return (df.join(F.broadcast(offsets), FILE)
            .withColumn(name, F.col("_src_offset") + F.col(ROW))
            .drop(FILE, ROW, "_src_offset"))
