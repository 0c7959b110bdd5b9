"""Models trained with Spark ML on order-level features.

Training and test sets split by purchase date (before / on or after a cut-off)
so a model is judged on later orders than it learned from.  Each job saves its
fitted pipeline and a metrics table under its output folder and returns its
predictions for the test orders.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import MONEY, days_between, haversine_km, product_volume
from tessera.operators.profiling import literal_rows
from tessera.plans.analytics import rfm_scores
from tessera.plans.warehouse import StarSchema
from tessera.session import job_dir
from tessera.sources.sinks import write_table

CUTOFF = "2018-04-01 00:00:00"


def _cutoff():
    return F.lit(CUTOFF).cast("timestamp_ntz")


def _item_features(star: StarSchema) -> DataFrame:
    """Per order: item count, money totals, distinct sellers and products, weight and volume."""
    prods = star.dim_products().select("product_id", "product_weight_g",
                                       product_volume().alias("volume"))
    items = star.raw("order_items").where(F.col("order_id").isNotNull()).join(prods, "product_id", "left")
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(F.col("price").cast(MONEY)).cast("double").alias("items_price"),
        F.sum(F.col("freight_value").cast(MONEY)).cast("double").alias("items_freight"),
        F.count_distinct("seller_id").alias("n_sellers"), F.count_distinct("product_id").alias("n_products"),
        F.sum("product_weight_g").cast("double").alias("weight_g"), F.sum("volume").cast("double").alias("volume"),
        F.min("seller_id").alias("main_seller_id"))


def _filled(cols: list[str]) -> list:
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]


def purchase_features(star: StarSchema, orders: DataFrame, label: Column) -> DataFrame:
    """``orders`` (one row each) with ``label`` and what is known of them at the moment of purchase."""
    purchase = F.col("order_purchase_timestamp")
    cust = star.dim_customers().select("customer_id", "customer_state", F.col("lat").alias("c_lat"),
                                       F.col("lng").alias("c_lng"))
    sell = star.dim_sellers().select(F.col("seller_id").alias("main_seller_id"), "seller_state",
                                     F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    base = (orders.join(_item_features(star), "order_id", "left").join(cust, "customer_id", "left")
            .join(sell, "main_seller_id", "left"))
    return base.select(
        "order_id", purchase.alias("purchase"), label.alias("label"),
        F.coalesce(days_between(purchase, "order_estimated_delivery_date"), F.lit(0.0)).alias("estimated_days"),
        F.coalesce(haversine_km("c_lat", "c_lng", "s_lat", "s_lng"), F.lit(-1.0)).alias("distance_km"),
        F.month(purchase).cast("double").alias("month"), F.dayofweek(purchase).cast("double").alias("dow"),
        F.hour(purchase).cast("double").alias("hour"),
        F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
        *_filled(["n_items", "items_price", "items_freight", "n_sellers", "weight_g", "volume"]))


def low_review_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict whether an order's latest review score will be 2 or lower.

    Features: order status, delivery time and delay against the estimate, item
    and payment totals.  Logistic regression; the test area under the ROC
    curve is written to the metrics table.  Returns ``order_id, p_low`` for the
    labelled test orders.
    """
    star = StarSchema(spark, root)
    folder = job_dir(spark, "low_review_score_model", root)
    orders = star.orders()
    scores = star.latest_review_scores().where(F.col("average_review_score").isNotNull())
    base = (orders.join(scores, "order_id").join(_item_features(star), "order_id", "left")
            .join(star.payments_agg(), "order_id", "left"))
    delivered, purchase = F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")
    estimate = F.col("order_estimated_delivery_date")
    feats = base.select(
        "order_id", "order_status", purchase.alias("purchase"),
        (F.col("average_review_score") <= 2).cast("double").alias("label"),
        F.coalesce(days_between(purchase, delivered), F.lit(-1.0)).alias("delivery_days"),
        F.coalesce(days_between(estimate, delivered), F.lit(0.0)).alias("delay_days"),
        F.coalesce((delivered > estimate).cast("double"), F.lit(0.0)).alias("is_late"),
        delivered.isNull().cast("double").alias("not_delivered"),
        F.coalesce(days_between(purchase, estimate), F.lit(0.0)).alias("estimated_days"),
        *_filled(["n_items", "items_price", "items_freight", "n_sellers", "total_payment_value",
                  "payment_installments"]))
    numeric = ["delivery_days", "delay_days", "is_late", "not_delivered", "estimated_days", "n_items",
               "items_price", "items_freight", "n_sellers", "total_payment_value", "payment_installments"]
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="order_status", outputCol="status_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["status_ix"], outputCols=["status_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["status_vec"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01)])
    train = feats.where(F.col("purchase") < _cutoff())
    test = feats.where(F.col("purchase") >= _cutoff())
    model = pipe.fit(train)
    model.write().overwrite().save(f"{folder}/model")
    scored = model.transform(test).select("order_id", "label", vector_to_array("probability")[1].alias("p_low"))
    out = write_table(scored, f"{folder}/predictions")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label").evaluate(out) \
        if out.select("label").distinct().count() > 1 else None
    write_table(literal_rows(spark, [("test_auc", None if auc is None else float(auc)),
                                     ("n_test", float(out.count()))], ["metric", "value"])
                .select("metric", F.col("value").cast("double")), f"{folder}/metrics")
    return out.select("order_id", "p_low")


def delivery_days_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict days from purchase to delivery from what is known at purchase time.

    Features: the promised delivery days, item count, price, freight, weight,
    volume, sellers, customer and seller states, customer-seller distance and
    purchase calendar.  Gradient-boosted trees, calibrated to the median; the
    test mean absolute error and that of predicting the training median are
    written to the metrics table.  Returns ``order_id, predicted_days``.
    """
    star = StarSchema(spark, root)
    folder = job_dir(spark, "delivery_days_model", root)
    purchase, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    orders = star.orders().where((F.col("order_status") == "delivered") & purchase.isNotNull() & delivered.isNotNull())
    # Stored, as fitting and scoring read the features about ten times.
    feats = write_table(purchase_features(star, orders, days_between(purchase, delivered)), f"{folder}/features")
    numeric = ["estimated_days", "distance_km", "month", "dow", "hour", "n_items", "items_price",
               "items_freight", "n_sellers", "weight_g", "volume"]
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=["customer_state", "seller_state"], outputCols=["c_ix", "s_ix"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["c_ix", "s_ix"], outputCol="features"),
        GBTRegressor(maxIter=20, maxDepth=4, stepSize=0.1, subsamplingRate=0.8,
                     minInstancesPerNode=50, maxBins=64, seed=7)])
    train = feats.where(F.col("purchase") < _cutoff())
    test = feats.where(F.col("purchase") >= _cutoff())
    weight = _choose_shrinkage(pipe, train)
    model = pipe.fit(train)
    model.write().overwrite().save(f"{folder}/model")
    shift, median = _median_shift(model.transform(train))
    write_table(spark.createDataFrame([(shift, median, weight)], "shift double, median double, weight double"),
                f"{folder}/calibration")
    scored = write_table(predicted_days(spark, folder, test).select("order_id", "label", "predicted_days"), f"{folder}/predictions")
    metrics = scored.agg(F.avg(F.abs(F.col("predicted_days") - F.col("label"))).alias("test_mae"),
                         F.avg(F.abs(F.lit(median) - F.col("label"))).alias("median_baseline_mae"),
                         F.count(F.lit(1)).cast("double").alias("n_test"))
    write_table(metrics.select(F.expr("stack(4, 'test_mae', test_mae, 'median_baseline_mae', "
                                      "median_baseline_mae, 'n_test', n_test, 'shrinkage', "
                                      f"CAST({float(weight)} AS DOUBLE)) AS (metric, value)")),
                f"{folder}/metrics")
    return scored.select("order_id", "predicted_days")


def predicted_days(spark: SparkSession, folder: str, feats: DataFrame) -> DataFrame:
    """``feats`` (see ``purchase_features``) with ``predicted_days`` by the delivery model saved in ``folder``."""
    shift, median, weight = spark.read.parquet(f"{folder}/calibration").first()
    return PipelineModel.load(f"{folder}/model").transform(feats).withColumn(
        "predicted_days", _shrunk(F.col("prediction") + F.lit(shift), median, weight))


def _median_shift(fitted: DataFrame) -> tuple[float, float]:
    """Median residual of a fitted regressor and the median label.

    Trees predict conditional means; delivery times are right-skewed, so
    predictions are shifted by the median residual, which minimises absolute
    error for the residual distribution.
    """
    row = fitted.select(F.percentile_approx(F.col("label") - F.col("prediction"), 0.5, 10000),
                        F.percentile_approx("label", 0.5, 10000)).first()
    return float(row[0]), float(row[1])


def _shrunk(prediction, median: float, weight: float):
    """Pull a prediction toward the median label by ``1 - weight``."""
    return F.lit(median) + F.lit(weight) * (prediction - F.lit(median))


def _choose_shrinkage(pipe: Pipeline, train: DataFrame, weights=(0.0, 0.25, 0.5, 1.0)) -> float:
    """Pick how much of the model to trust from a later slice of the training period.

    The model is fitted on the earlier 80% of training orders (by purchase time)
    and each weight is scored by absolute error on the rest; weight 0 is the
    plain median.  When the features carry little signal this keeps the model
    from doing worse than the median.
    """
    split = train.select(F.percentile_approx(F.unix_micros(F.col("purchase").cast("timestamp")), 0.8, 10000)).first()[0]
    when = F.unix_micros(F.col("purchase").cast("timestamp"))
    early, late = train.where(when < split), train.where(when >= split)
    model = pipe.fit(early)
    shift, median = _median_shift(model.transform(early))
    scored = model.transform(late).withColumn("_p", F.col("prediction") + F.lit(shift))
    errors = scored.agg(*[F.avg(F.abs(_shrunk(F.col("_p"), median, w) - F.col("label"))).alias(f"e{i}")
                          for i, w in enumerate(weights)]).first()
    best = min(range(len(weights)), key=lambda i: (errors[i], weights[i]))
    return float(weights[best])


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict at purchase time whether an order will arrive after its promised date.

    Features as for ``delivery_days_model``.  Logistic regression on the promised
    time in narrow bands, so that its effect may take any shape, with the other
    features beside it; its outputs are probabilities without further calibration.
    Orders bought before the cut-off train it.  Returns ``order_id, p_late`` for all
    later orders.  The metrics table has the area under the ROC curve and the mean
    squared error on those delivered, and the error of always predicting the
    training set's late rate.
    """
    star = StarSchema(spark, root)
    folder = job_dir(spark, "late_delivery_model", root)
    delivered, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    label = F.when((F.col("order_status") == "delivered") & delivered.isNotNull(), (delivered > promised).cast("double"))
    feats = write_table(purchase_features(star, star.orders().where("order_id IS NOT NULL"), label)
                        .withColumn("km_per_day", F.greatest("distance_km", F.lit(0.0)) / F.greatest("estimated_days", F.lit(0.5))),
                        f"{folder}/features")
    numeric = ["estimated_days", "distance_km", "km_per_day", "month", "n_items", "items_price", "items_freight", "weight_g", "volume"]
    bands = [float("-inf"), *[float(x) for x in (*range(1, 31), *range(32, 61, 4))], float("inf")]
    pipe = Pipeline(stages=[
        Bucketizer(splits=bands, inputCol="estimated_days", outputCol="band", handleInvalid="keep"),
        StringIndexer(inputCols=["customer_state", "seller_state"], outputCols=["c_ix", "s_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["band", "c_ix", "s_ix"], outputCols=["band_vec", "c_vec", "s_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "band_vec", "c_vec", "s_vec"], outputCol="features"),
        LogisticRegression(maxIter=60, regParam=0.001)])
    train, test = feats.where((F.col("purchase") < _cutoff()) & F.col("label").isNotNull()), feats.where(F.col("purchase") >= _cutoff())
    rate, classes = train.agg(F.coalesce(F.avg("label"), F.lit(0.0)), F.count_distinct("label")).first()
    if classes < 2:  # nothing to learn from: everyone gets the rate seen so far
        scored = test.withColumn("p_late", F.lit(float(rate)))
    else:
        model = pipe.fit(train)
        model.write().overwrite().save(f"{folder}/model")
        scored = model.transform(test).withColumn("p_late", vector_to_array("probability")[1])
    out = write_table(scored.select("order_id", "label", "p_late"), f"{folder}/predictions")
    known = out.where("label IS NOT NULL")
    error = known.agg(F.avg((F.col("p_late") - F.col("label"))**2).alias("error"), F.avg((F.lit(float(rate)) - F.col("label"))**2).alias("rate_error"),
                      F.count_distinct("label").alias("classes")).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late").evaluate(known) if error.classes > 1 else None
    write_table(spark.createDataFrame([("test_auc", auc), ("test_squared_error", error.error), ("rate_squared_error", error.rate_error)],
                                      "metric string, value double"), f"{folder}/metrics")
    return out.select("order_id", "p_late")


def customer_segments_kmeans(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Cluster persons into ``k`` segments by recency, frequency and monetary value.

    Frequency and monetary value are log-scaled, then all three standardised.
    Returns ``customer_unique_id, recency_days, frequency, monetary, segment``.
    """
    folder = job_dir(spark, "customer_segments_kmeans", root)
    rfm = rfm_scores(spark, root)
    # Stored, as scaling, clustering and the result each read the features.
    feats = write_table(rfm.select("*", F.log1p("frequency").alias("log_f"), F.log1p(F.greatest(F.lit(0.0), "monetary"))
                                   .alias("log_m")), f"{folder}/features")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "log_f", "log_m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=11, featuresCol="features", predictionCol="segment")])
    model = pipe.fit(feats)
    model.write().overwrite().save(f"{folder}/model")
    out = model.transform(feats).select("customer_unique_id", "recency_days", "frequency", "monetary",
                                        F.col("segment").cast("int").alias("segment"))
    return write_table(out, f"{folder}/segments")
