"""CSV exports of the raw tables: the marketplace's dialect, written and read.

The dialect: a header row, comma separators, UTF-8 with a byte-order mark,
CRLF line ends, double-quote quoting with doubled inner quotes (free text may
hold commas, quotes and line breaks), nulls as empty fields and timestamps as
``YYYY-MM-DD HH:MM:SS``.  Readers also take ``NA``, ``N/A``, ``NULL``,
``null``, ``None`` and ``NaN`` fields as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tessera.functions.scalar import parse_timestamp_text
from tessera.schemas import column_names, raw_schema
from tessera.sources.position import FILE, ROW

# Whole-field values read as null, besides the empty field.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "None", "NaN")
BOM = "\ufeff"
# Holds the text of rows whose number of fields differs from the header's.
MALFORMED = "_malformed"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV export in the marketplace dialect (one folder of part files)."""
    first = df.columns[0]
    out = df.withColumnRenamed(first, BOM + first)
    (out.write.mode("overwrite")
     .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
     .option("lineSep", "\r\n").option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", "")
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .csv(path))


def read_csv_fields(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """The fields of a CSV export of raw table ``table`` as text, in the table's column order.

    Columns are found by their header names, in any order; others are left out, and
    a missing one raises an error.  All files of an export must have the same
    header.  Empty fields and null tokens are null.  ``_malformed`` holds the text
    of records with too few or too many fields; ``_src_file`` and ``_src_row`` say
    where a record stood (see ``sources.position.number_rows``).

    Any quoted field may hold line breaks, so files are parsed in multi-line
    mode, which reads each file in one task: an export's parallelism comes
    from its part files.  ``multiline=False`` splits large files when the
    export is known to have no line breaks inside fields.
    """
    reader = (spark.read.option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
              .option("encoding", "UTF-8").option("nullValue", "").option("mode", "PERMISSIVE").option("multiLine", multiline))
    header = [name.lstrip(BOM) for name in reader.csv(path).columns]
    names = column_names(table)
    if missing := [name for name in names if name not in header]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    fields = [StructField(name, StringType(), True) for name in [*header, MALFORMED]]
    raw = (reader.schema(StructType(fields)).option("enforceSchema", False)
           .option("columnNameOfCorruptRecord", MALFORMED).csv(path))
    return raw.select(*[F.when(~F.col(name).isin("", *NULL_TOKENS), F.col(name)).alias(name) for name in names], MALFORMED,
                      F.col("_metadata.file_path").alias(FILE), F.monotonically_increasing_id().alias(ROW))


def read_csv_export(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """Read a CSV export of raw table ``table`` (see ``read_csv_fields``) and apply its declared schema.

    A column ``_reject_reason`` says that a row has too few or too many fields, or
    names the first column whose text does not convert to its type (null when the
    row is valid).
    """
    return conform(read_csv_fields(spark, path, table, multiline).drop(FILE, ROW), raw_schema(table))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert columns to ``schema``; ``_reject_reason`` names the first that fails.

    Timestamps given as text must be ``YYYY-MM-DD HH:MM:SS``; other text is
    converted with a checked cast.  Columns already of the target type pass.  Rows
    with a ``_malformed`` text have the wrong number of fields.
    """
    converted, reasons = [], []
    if MALFORMED in df.columns:
        reasons.append(F.when(F.col(MALFORMED).isNotNull(), "wrong number of fields"))
    current = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        src = F.col(f.name)
        if current[f.name] == f.dataType:
            value = src
        elif isinstance(f.dataType, TimestampNTZType) and isinstance(current[f.name], StringType):
            value = parse_timestamp_text(src)
        else:
            value = src.try_cast(f.dataType)
        converted.append(value.alias(f.name))
        reasons.append(F.when(src.isNotNull() & value.isNull(),
                              F.lit(f"{f.name}: cannot convert to {f.dataType.simpleString()}")))
    extra = [c for c in df.columns if c not in schema.fieldNames() and c != MALFORMED]
    return df.select(*converted, *extra, F.coalesce(*reasons).alias("_reject_reason"))
