"""Products to recommend beside a product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.windows import top_n_per_group
from tessera.plans.warehouse import StarSchema
from tessera.session import materialize

# Persons with more products than this are not expanded into pairs of products.
LARGE_BASKET = 200


def similar_products(bought: DataFrame, n: int = 10, large: int = LARGE_BASKET) -> DataFrame:
    """Per product of ``bought`` (distinct ``person``, ``product``), the ``n`` others most similar in their buyers.

    The similarity is the cosine: common buyers over the root of the product of both
    numbers of buyers.  Ties go by more common buyers, then by id.

    Persons with up to ``large`` products are expanded into pairs of products.  The few
    others would give a pair for nearly any two products, so products are grouped by which
    of these persons bought them.  To a given product, all of a group have equally many of
    these buyers in common; without further common buyers, those with the fewest buyers
    are the most similar.  The first ``n`` of each group, and one more for the product
    itself, therefore hold every product that can be among the ``n`` best.
    """
    persons = bought.groupBy("person").agg(F.count(F.lit(1)).alias("_size"))
    bought = materialize(bought.join(persons, "person"))
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    small = bought.where(F.col("_size").between(2, large)).select("person", "product")
    pairs = (small.join(small.withColumnRenamed("product", "other"), "person").where("product <> other")
             .groupBy("product", "other").agg(F.count(F.lit(1)).alias("_common")))

    heavy = bought.where(F.col("_size") > large).select("person", "product")
    hashes = [F.xxhash64("person", F.lit(seed)) for seed in (1, 2)]
    groups = materialize(heavy.groupBy("product").agg(F.struct(
        F.count(F.lit(1)), *[F.bit_xor(h) for h in hashes]).cast("struct<n:bigint,a:bigint,b:bigint>").alias("group")))
    members = heavy.join(groups, "product").select("person", "group").distinct()
    shared = materialize(members.join(members.withColumnRenamed("group", "other_group"), "person")
                         .groupBy("group", "other_group").agg(F.count(F.lit(1)).alias("_heavy")))
    first = top_n_per_group(groups.join(buyers, "product"), ["group"], [F.col("buyers"), F.col("product")], n + 1)
    candidates = (groups.join(shared, "group")
                  .join(first.select(F.col("group").alias("other_group"), F.col("product").alias("other")), "other_group")
                  .where("product <> other").select("product", "other", F.lit(0).cast("bigint").alias("_common")))

    both = (pairs.unionByName(candidates).groupBy("product", "other").agg(F.sum("_common").alias("_common"))
            .join(groups, "product", "left")
            .join(groups.select(F.col("product").alias("other"), F.col("group").alias("other_group")), "other", "left")
            .join(shared, ["group", "other_group"], "left")
            .join(buyers, "product").join(buyers.select(F.col("product").alias("other"), F.col("buyers").alias("_others")), "other")
            .withColumn("common", F.col("_common") + F.coalesce("_heavy", F.lit(0))))
    # For one product, the squared similarity follows this ratio; as a decimal, it keeps unequal ratios apart.
    ratio = (F.col("common") * F.col("common")).cast("decimal(20,0)") / F.col("_others").cast("decimal(17,0)")
    top = top_n_per_group(both.withColumn("_ratio", ratio), ["product"],
                          [F.col("_ratio").desc(), F.col("common").desc(), F.col("other")], n, "position")
    return top.select("product", "position", "other", "common",
                      (F.col("common") / F.sqrt(F.col("buyers").cast("double") * F.col("_others"))).alias("similarity"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For every product, the ten other products that share most of its buyers.

    A person's orders count together, whatever their status; repeated rows and quantities
    change nothing.
    """
    star = StarSchema(spark, root)
    people = star.customer_records("customer_unique_id").where("customer_unique_id IS NOT NULL")
    bought = (star.raw("order_items").where("product_id IS NOT NULL").select("order_id", F.col("product_id").alias("product"))
              .join(star.orders("customer_id"), "order_id").join(people, "customer_id")
              .select(F.col("customer_unique_id").alias("person"), "product").distinct())
    return similar_products(bought).select(
        F.col("product").alias("product_id"), "position", F.col("other").alias("recommended_id"),
        F.col("common").alias("n_common_buyers"), "similarity")
