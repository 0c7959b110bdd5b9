"""Coordinates for dimension rows whose city is spelt differently in the geolocation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import fold_text
from tessera.operators.dedup import distinct_rows, keep_first
from tessera.operators.joins import left_join
from tessera.operators.profiling import union_all
from tessera.plans.warehouse import StarSchema


def locate(places: DataFrame, geolocation: DataFrame) -> DataFrame:
    """``places`` (``zip``, ``city``, ``state`` and more) with ``lat``, ``lng`` and ``match_level``.

    The level is the first of ``exact``, ``folded`` (the city but for accents, case and
    white space) and ``zip`` (the zip prefix alone) that a geolocation row meets, else
    ``none``; the coordinates are the means over all rows that meet it.  Repeated
    geolocation rows count once.
    """
    # Sums per spelling serve all three levels, so points are read and folded once.
    sums = (distinct_rows(geolocation).groupBy(F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_city").alias("city"),
                                               F.col("geolocation_state").alias("state"))
            .agg(F.sum("geolocation_lat").alias("lat"), F.sum("geolocation_lng").alias("lng"),
                 F.count("geolocation_lat").alias("n_lat"), F.count("geolocation_lng").alias("n_lng")))
    spellings = (sums.select("city").union(places.select("city")).where("city IS NOT NULL").distinct()
                 .withColumn("folded", fold_text("city")))
    sums, found = left_join(sums, spellings, "city"), left_join(places, spellings, "city")
    levels = {"exact": ["zip", "city", "state"], "folded": ["zip", "folded", "state"], "zip": ["zip"]}
    for level, keys in levels.items():
        means = sums.na.drop(subset=keys).groupBy(*keys).agg(F.struct(
            (F.sum("lat") / F.sum("n_lat")).alias("lat"), (F.sum("lng") / F.sum("n_lng")).alias("lng"),
            F.lit(level).alias("match_level")).alias(f"_{level}"))
        found = left_join(found, means, keys)
    best = F.coalesce(*[F.col(f"_{level}") for level in levels])
    return found.select(*places.columns, best["lat"].alias("lat"), best["lng"].alias("lng"),
                        F.coalesce(best["match_level"], F.lit("none")).alias("match_level"))


def recovered_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates for every customer and seller of the dimensions, and how each was found (see ``locate``)."""
    star = StarSchema(spark, root)
    places = union_all([keep_first(star.raw(table, True), f"{prefix}_id").select(
        F.lit(name).alias("dimension_name"), F.col(f"{prefix}_id").alias("id"), F.col(f"{prefix}_zip_code_prefix").alias("zip"),
        F.col(f"{prefix}_city").alias("city"), F.col(f"{prefix}_state").alias("state"))
        for name, table, prefix in (("dim_customers", "order_customers", "customer"), ("dim_sellers", "sellers", "seller"))])
    return locate(places, star.raw("geolocation")).select("dimension_name", "id", "lat", "lng", "match_level")
