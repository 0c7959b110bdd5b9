"""The forecast and the lateness model against their naive rivals, and without a look ahead."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans.forecast import category_demand_forecast
from tessera.plans.models import late_delivery_model
from tessera.schemas import RAW_TABLES
from tessera.session import job_dir
from tests.conftest import data_root


@pytest.fixture(scope="module")
def large() -> str:
    return os.path.join(data_root(), "sf0.1")


def metrics(spark, job, root):
    return dict(spark.read.parquet(job_dir(spark, job, root) + "/metrics").collect())


def test_forecast_beats_the_repeated_week_and_sees_no_later_order(spark, large, tmp_path):
    got = sorted(map(str, category_demand_forecast(spark, large).collect()))
    found = metrics(spark, "category_demand_forecast", large)
    assert found["absolute_error"] <= 0.9 * found["repeated_week_error"]
    for table in RAW_TABLES:
        df = spark.read.parquet(f"{large}/{table}.parquet")
        if table == "market_orders":
            df = df.where(F.col("order_purchase_timestamp") < F.lit("2018-08-06").cast("timestamp_ntz"))
        df.coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    assert sorted(map(str, category_demand_forecast(spark, str(tmp_path)).collect())) == got


def test_lateness_is_ranked_and_calibrated(spark, large):
    out = late_delivery_model(spark, large)
    assert out.where("p_late IS NULL OR p_late NOT BETWEEN 0 AND 1").count() == 0
    found = metrics(spark, "late_delivery_model", large)
    assert found["test_auc"] >= 0.8 and found["test_squared_error"] <= 0.9 * found["rate_squared_error"]
