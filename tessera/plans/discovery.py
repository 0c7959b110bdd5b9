"""What the raw tables' values tell by themselves: references between columns, and buyers' complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tessera.functions.scalar import fold_text
from tessera.operators.profiling import union_all
from tessera.plans.warehouse import StarSchema
from tessera.session import materialize
from tessera.sources.tables import read_raw

# Scores up to this one are bad reviews.
LOW_SCORE = 2


def common_values(tables: dict[str, DataFrame], kind: type, as_type: str) -> DataFrame:
    """Every ordered pair of different columns of ``kind`` that have a value in common.

    Equal values of all columns are brought together once, counted per column
    beforehand.  So no two columns are joined, and a value that fills a column is one row.
    """
    parts = []
    for name, df in tables.items():
        columns = [f.name for f in df.schema if isinstance(f.dataType, kind)]
        if columns:
            values = F.array(*[F.struct(F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name")).alias("column"),
                                        F.col(c).cast(as_type).alias("value")) for c in columns])
            parts.append(df.select(F.explode(values).alias("v")).select("v.*").where("value IS NOT NULL"))
    counted = union_all(parts).groupBy("value", "column").agg(F.count(F.lit(1)).alias("n"))
    # At most one entry per column of the tables.
    holders = materialize(counted.groupBy("value").agg(F.collect_list(F.struct("column", "n")).alias("holders")).select("holders"))
    totals = (holders.select(F.explode("holders").alias("h")).groupBy("h.column")
              .agg(F.count(F.lit(1)).alias("n_values"), F.sum("h.n").alias("_rows")))
    found = (holders.where(F.size("holders") > 1).select("holders", F.explode("holders").alias("h"))
             .select("h", F.explode("holders.column").alias("other")).where("h.column <> other")
             .groupBy("h.column", "other").agg(F.count(F.lit(1)).alias("n_found"), F.sum("h.n").alias("_found")))
    return found.join(totals, "column").select(
        "column.table_name", "column.column_name", F.col("other.table_name").alias("other_table"),
        F.col("other.column_name").alias("other_column"), "n_values", "n_found", (F.col("_rows") - F.col("_found")).alias("n_rows_missing"))


def discover_references(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the raw tables may refer to which others, from their values alone.

    Text is compared with text and whole numbers with whole numbers, exactly.  A column
    that refers to another has few rows whose value is missing there.
    """
    tables = read_raw(spark, root)
    return common_values(tables, StringType, "string").unionByName(common_values(tables, IntegralType, "bigint"))


def review_complaint_words(spark: SparkSession, root: str) -> DataFrame:
    """The words of bad reviews and of the others, with the log odds that set them apart.

    A word is a run of letters in the title or message, without accents and in lower
    case.  Each review counts once per word.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.regexp_extract_all(fold_text("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    reviews = (StarSchema(spark, root).raw("order_reviews")
               .select(F.coalesce(F.col("review_score") <= LOW_SCORE, F.lit(False)).alias("low"), text.alias("text"))
               .where("text <> ''").select("low", words.alias("words")).where(F.size("words") > 0))
    # The empty word stands in every review and counts them.
    counts = materialize(reviews.select("low", F.explode(F.array_append("words", F.lit(""))).alias("word")).groupBy("word")
                         .agg(F.count_if("low").alias("n_low"), F.count_if(~F.col("low")).alias("n_other")))
    all_reviews = counts.where("word = ''").select("n_low", "n_other").first() or (0, 0)

    def log_odds(n: str, total: int):
        return F.log((F.col(n) + 0.5) / (F.lit(total) - F.col(n) + 0.5))

    return counts.where("word <> ''").select(
        "word", "n_low", "n_other", (log_odds("n_low", all_reviews[0]) - log_odds("n_other", all_reviews[1])).alias("log_odds"))
