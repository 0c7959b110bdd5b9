"""Where jobs of this package write their files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import shared_dir


def new_folder(spark: SparkSession, job: str) -> str:
    """A URI below the cluster's shared folder that no run has used before."""
    folder = f"{shared_dir(spark)}/tessera/{job}-{uuid.uuid4().hex[:12]}"
    folder = folder if ":/" in folder else f"file://{folder}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder and read from there.

    Later steps then neither repeat the work nor depend on the executors that did
    it, and Spark knows the table's size when it plans their joins.
    """
    folder = new_folder(df.sparkSession, "step")
    df.write.parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")
