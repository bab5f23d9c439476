"""Loads the history before each series' first observation, which the daily trailing window never asks for."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.functions.parsing import DATE_TEXT_FORMAT, parse_obs_date
from seriesforge.operators.ingest import classify_body, history_requests
from seriesforge.operators.refine import refine_silver
from seriesforge.plans.landing import DEFAULT_SOURCE, landed_spans
from seriesforge.plans.layers import layer_paths, refresh_layers
from seriesforge.plans.workspace import materialize
from seriesforge.sources.bronze_store import as_stored, has_envelopes, read_bronze, write_envelopes
from seriesforge.sources.http import fetch_series, http_get

ANSWER_POINTS = "array<struct<data: string, valor: string>>"


def joined_answers(answers: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """One envelope per series and run date from the answers to all its windows, each day once.

    If a day is answered twice, the greatest value text stays. A series has one point per day, so its envelope
    is as long as the calendar. Every answer must be usable.
    """
    pair = ["series_id", "run_date"]
    points = answers.select(*pair, F.inline(F.from_json("body", ANSWER_POINTS))).withColumn("day", parse_obs_date("data"))
    days = points.where("day IS NOT NULL").groupBy(*pair, "day").agg(F.max("valor").alias("valor"))
    joined = days.groupBy(*pair).agg(F.array_sort(F.collect_list(F.struct("day", "valor"))).alias("points"))
    texts = F.transform("points", lambda p: F.struct(F.date_format(p["day"], DATE_TEXT_FORMAT).alias("data"), p["valor"].alias("valor")))
    return answers.select(*pair).distinct().join(joined, pair, "left").select(
        *pair,
        F.lit(source).alias("source"),
        F.coalesce(F.size("points"), F.lit(0)).cast("long").alias("n_points"),
        F.coalesce(F.to_json(texts, {"ignoreNullFields": "false"}), F.lit("[]")).alias("points_json"),
    )


def load_history(
    spark: SparkSession,
    catalog: DataFrame,
    envelopes: DataFrame,
    root: str,
    url_template: str,
    first_day: dt.date,
    run_date: dt.date,
    transport=http_get,
    parallelism: int | None = None,
) -> DataFrame:
    """Ask the API for each listed series' days since ``first_day`` that come before its first observation.

    Answers land in ``root/history``, a raw store of its own, so they never replace the envelope of a daily run.
    Silver and gold are rebuilt below ``root`` from both. A series with a failed request lands nothing; its
    failures are written to ``root/reports/failed_history``. Returns one row per series landed.
    """
    requests = history_requests(catalog, refine_silver(envelopes), first_day, run_date, url_template)
    kind, _ = classify_body(F.col("body"))
    usable = F.coalesce((F.col("http_status") == 200) & (kind == "array"), F.lit(False))
    answers = materialize(fetch_series(requests, transport, parallelism=parallelism).withColumn("usable", usable), "history_answers")
    paths = layer_paths(root)
    failed = answers.where("not usable").select("series_id", "url", "http_status", "error")
    failed.write.mode("overwrite").parquet(f"{paths['reports']}/failed_history")
    complete = answers.join(failed.select("series_id").distinct(), "series_id", "left_anti")
    store = f"{root.rstrip('/')}/history"
    earlier = has_envelopes(spark, store)
    joined = materialize(joined_answers(complete), "history_envelopes")
    write_envelopes(joined, store)
    asked = complete.groupBy("series_id", "run_date").agg(F.count("*").alias("n_requests"))
    # Both the layers and the report use the envelopes, so they are parsed once; those of a new store are all in ``joined``.
    landed = materialize(read_bronze(spark, store) if earlier else as_stored(joined), "history_landed")
    refresh_layers(spark, envelopes.select(*landed.columns).unionByName(landed), root, register=False)
    return landed_spans(landed).join(asked, ["series_id", "run_date"]).select("series_id", "path", "n_requests", "n_points", "first_date", "last_date")
