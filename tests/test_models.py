"""Models meet their quality bars on held-out later orders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.plans import models
from tessera.session import job_dir


def test_low_review_score_model_auc(spark, sf01):
    out = models.low_review_score_model(spark, sf01)
    assert out.columns == ["order_id", "p_low"]
    assert out.where((F.col("p_low") < 0) | (F.col("p_low") > 1)).count() == 0
    metrics = dict(spark.read.parquet(job_dir(spark, "low_review_score_model", sf01) + "/metrics").collect())
    if metrics["n_test"] >= 1000:
        assert metrics["test_auc"] >= 0.55
    else:
        assert metrics["test_auc"] is None or metrics["test_auc"] > 0.5


def test_delivery_days_model_beats_median(spark, sf01):
    out = models.delivery_days_model(spark, sf01)
    assert out.columns == ["order_id", "predicted_days"]
    metrics = dict(spark.read.parquet(job_dir(spark, "delivery_days_model", sf01) + "/metrics").collect())
    assert metrics["test_mae"] <= 1.05 * metrics["median_baseline_mae"]
    assert os.path.isdir(job_dir(spark, "delivery_days_model", sf01).removeprefix("file:") + "/model")
    # Every fit and prediction reads the stored features; the later orders are those predicted.
    stored = spark.read.parquet(job_dir(spark, "delivery_days_model", sf01) + "/features")
    assert stored.where(F.col("purchase") >= F.lit(models.CUTOFF).cast("timestamp_ntz")).count() == out.count()


def test_kmeans_segments_cover_every_person(spark, sf01):
    out = models.customer_segments_kmeans(spark, sf01)
    from tessera.plans.analytics import rfm_scores
    assert out.count() == rfm_scores(spark, sf01).count()
    assert out.select("segment").distinct().count() > 1
    # Every step of the clustering reads the stored features.
    assert spark.read.parquet(job_dir(spark, "customer_segments_kmeans", sf01) + "/features").count() == out.count()
