"""Where jobs write their layers when the caller gives no location.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``, the same place Spark
cuts lineage to, so every executor can read what another wrote. Only a local session without that
setting gets a fresh temporary folder of its own.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    base = spark.conf.get(CHECKPOINT_SETTING, None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="seriesforge-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared folder."""
    return f"{shared_dir(spark)}/seriesforge/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and return it read back.

    For an intermediate that several branches of one job consume (silver feeding both the latest
    values and gold, say): it is computed once instead of once per branch, and the written table
    also cuts the lineage, so a lost executor re-reads it rather than recomputing from raw data.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/table"
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
