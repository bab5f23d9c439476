"""Continuous landing of API answers as bronze envelopes.

Every micro-batch adds one row per series and run date to a log: its latest usable answer, or else
an unusable one. That answer is landed only if it is newer (greater requested_at, then response_id)
than anything logged by earlier batches, so an unusable or older answer never replaces a landed
envelope. The log is partitioned by month of the run date, and a batch reads only the months that it
touches, however long the history; it is also partitioned by batch, so a replayed batch replaces its
own entries and nothing else. The manifest is derived from the log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge import schemas
from seriesforge.functions.parsing import month_key
from seriesforge.operators.ingest import classify_body, latest_request
from seriesforge.operators.refine import pick_per_key
from seriesforge.plans.landing import DEFAULT_SOURCE
from seriesforge.sources.bronze_store import bronze_path, write_envelopes
from seriesforge.sources.layers import read_layer_or_empty, write_layer
from seriesforge.streaming.sources import BATCH_BYTES, response_stream, run_to_end

PAIR = ["series_id", "run_date"]


def _log(spark: SparkSession, path: str) -> DataFrame:
    return read_layer_or_empty(spark, path, schemas.LANDING_LOG)


def land_batch(batch: DataFrame, batch_id: int, bronze_root: str, log_path: str, source: str) -> None:
    """Land one micro-batch of answers and log its decisions."""
    spark = batch.sparkSession
    kind, n = classify_body(F.col("body"))
    answers = batch.select(
        *PAIR,
        "requested_at",
        "response_id",
        "body",
        F.coalesce((F.col("http_status") == 200) & (kind == "array"), F.lit(False)).alias("usable"),
        n.alias("n_points"),
    )
    best = pick_per_key(answers, PAIR, [F.desc("usable"), *latest_request()])
    first, last = batch.agg(F.min(month_key("run_date")), F.max(month_key("run_date"))).first()
    earlier = _log(spark, log_path).where(F.col("run_month").between(first, last) & (F.col("batch_id") != batch_id) & F.col("usable"))
    best_old = pick_per_key(earlier, PAIR, latest_request()).select(
        *PAIR, F.col("requested_at").alias("_old_at"), F.col("response_id").alias("_old_id")
    )
    newer = best.where("usable").join(best_old, PAIR, "left").where(
        F.col("_old_at").isNull()
        | (F.col("requested_at") > F.col("_old_at"))
        | ((F.col("requested_at") == F.col("_old_at")) & (F.col("response_id") > F.col("_old_id")))
    )
    write_envelopes(
        newer.select(*PAIR, F.lit(source).alias("source"), "n_points", F.col("body").alias("points_json")),
        bronze_root,
    )
    entries = best.drop("body").withColumn("run_month", month_key("run_date")).withColumn("batch_id", F.lit(batch_id).cast("long"))
    write_layer(entries, log_path, partition_by=("run_month", "batch_id"), replace="partitions", tasks=spark.sparkContext.defaultParallelism)


def manifest_from_log(log: DataFrame) -> DataFrame:
    """Final manifest: per pair, the latest usable answer landed, else ``failed``."""
    pairs = log.select(*PAIR).distinct()
    best = pick_per_key(log.where("usable"), PAIR, latest_request()).select(*PAIR, "n_points")
    j = pairs.join(best.withColumn("_ok", F.lit(True)), PAIR, "left")
    ok = F.col("_ok").isNotNull()
    return j.select(
        *PAIR,
        F.when(ok, "written").otherwise("failed").alias("status"),
        F.when(ok, bronze_path(F.col("series_id"), F.col("run_date"))).alias("path"),
        F.when(ok, F.col("n_points")).alias("n_points"),
    )


def stream_response_ingest(
    spark: SparkSession, source_folder: str, root: str, batch_bytes: int = BATCH_BYTES, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Land answers arriving in ``source_folder`` under ``root/bronze``; return the manifest once
    everything available has been processed."""
    base = root.rstrip("/")
    bronze_root, log_path = f"{base}/bronze", f"{base}/_landing_log"

    def land(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, bronze_root, log_path, source)

    stream = response_stream(spark, source_folder, batch_bytes)
    run_to_end(stream.writeStream.foreachBatch(land), f"{base}/_checkpoints/landing")
    return manifest_from_log(_log(spark, log_path))
