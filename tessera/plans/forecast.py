"""Weekly demand per product category, forecast from its recent level and the market's growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.warehouse import StarSchema
from tessera.session import job_dir
from tessera.sources.sinks import write_table

# The Monday that the forecast is made on, and the weeks that it covers.
AS_OF = "2018-08-06"
HORIZON = 8
# Weeks that a level may be the mean of; backtests choose one of them.
LEVELS = (4, 8, 13, 26)
# Backtests are made as of so many weeks before.
BACKTESTS = (8, 12, 16, 20)
# Growth is measured between two stretches of so many weeks, and held within bounds.
GROWTH_WEEKS, MOST_GROWTH = 13, 1.5


def weekly_items(star: StarSchema, as_of: str = AS_OF) -> DataFrame:
    """``category``, ``week`` (0 begins at ``as_of``, earlier ones are negative) and ``n`` items bought."""
    bought = star.orders("order_purchase_timestamp").select("order_id", F.col("order_purchase_timestamp").cast("date").alias("day")).where("day IS NOT NULL")
    products = star.product_categories().withColumnRenamed("product_category_name", "category").where("product_id IS NOT NULL")
    week = F.floor(F.date_diff("day", F.lit(as_of).cast("date")) / 7).cast("int")
    return (star.raw("order_items").select("order_id", "product_id").join(bought, "order_id").join(products, "product_id", "left")
            .groupBy("category", week.alias("week")).agg(F.count(F.lit(1)).alias("n")))


def forecasts(weekly: DataFrame, starts: tuple[int, ...]) -> DataFrame:
    """Forecasts made at each of the weeks ``starts`` from the weeks before it.

    ``start``, ``level`` (weeks), ``grows``, ``category``, ``week`` and ``predicted``,
    for every category with an item before ``start``.
    """
    seen = weekly.withColumn("start", F.explode(F.array(*[F.lit(s) for s in starts]))).where("week < start")
    age = F.col("start") - F.col("week")
    # The growth per week of all categories together, from two neighbouring stretches.
    late, early = (F.sum(F.when((age > n) & (age <= n + GROWTH_WEEKS), F.col("n")).otherwise(0)) for n in (0, GROWTH_WEEKS))
    growth = seen.groupBy("start").agg(F.when(early > 0, F.least(F.greatest(late / early, F.lit(1 / MOST_GROWTH)), F.lit(MOST_GROWTH)))
                                       .otherwise(1.0).alias("growth"))
    levels = seen.groupBy("start", "category").agg(*[
        (F.sum(F.when(age <= n, F.col("n")).otherwise(0)) / n).alias(f"mean_{n}") for n in LEVELS])
    options = F.array(*[F.struct(F.lit(n).alias("level"), F.lit(grows).alias("grows"), F.col(f"mean_{n}").alias("mean"))
                        for n in LEVELS for grows in (False, True)])
    ahead = F.col("week") - F.col("start") + (F.col("level") + 1) / 2  # from the middle of the level's weeks
    return (levels.join(growth, "start").select("start", "category", "growth", F.explode(options).alias("o"))
            .select("start", "category", "growth", "o.*")
            .withColumn("week", F.explode(F.sequence("start", F.col("start") + HORIZON - 1)))
            .select("start", "level", "grows", "category", "week",
                    F.when(F.col("grows"), F.col("mean") * F.pow("growth", ahead / GROWTH_WEEKS)).otherwise(F.col("mean")).alias("predicted")))


def absolute_error(made: DataFrame, weekly: DataFrame, predicted: Column) -> DataFrame:
    """``made`` with the error of each row; a week without items counts 0.  Null is a category of its own."""
    actual = weekly.select(F.col("category").alias("_category"), F.col("week").alias("_week"), "n")
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("week") == F.col("_week"))
    return made.join(actual, same, "left").withColumn("error", F.abs(predicted - F.coalesce("n", F.lit(0))))


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast how many items of each category will be bought in each of the eight weeks from ``AS_OF``.

    A forecast is the category's mean over some recent weeks, with or without the
    growth of the whole market.  Backtests on earlier weeks choose how many weeks
    and whether it grows; later rows take no part.  The choice and all levels are
    saved as the model, and the summed absolute error, with that of repeating the
    last week, as metrics.
    """
    folder = job_dir(spark, "category_demand_forecast", root)
    weekly = write_table(weekly_items(StarSchema(spark, root)), f"{folder}/weekly")
    past = weekly.where("week < 0")
    tests = absolute_error(forecasts(past, tuple(-n for n in BACKTESTS)), past, F.col("predicted"))
    scores = tests.groupBy("level", "grows").agg(F.sum("error").alias("error")).orderBy("error", "level", "grows")
    chosen = scores.first() or (LEVELS[1], False)
    model = write_table(forecasts(past, (0,)).where((F.col("level") == chosen[0]) & (F.col("grows") == chosen[1])), f"{folder}/model")
    repeated = past.where("week = -1").select(F.col("category").alias("_last"), F.col("n").alias("last"))
    made = model.join(repeated, F.col("category").eqNullSafe(F.col("_last")), "left").na.fill(0, ["last"])
    errors = [absolute_error(made, weekly.where("week >= 0"), F.col(c)).agg(F.sum("error").alias("value")).select(F.lit(name).alias("metric"), "value")
              for name, c in (("absolute_error", "predicted"), ("repeated_week_error", "last"))]
    write_table(errors[0].union(errors[1]), f"{folder}/metrics")
    return model.select(F.col("category").alias("product_category_name"),
                        F.date_add(F.lit(AS_OF).cast("date"), F.col("week") * 7).alias("week_start"), F.col("predicted").alias("predicted_items"))
