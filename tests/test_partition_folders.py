"""Partitioned tables written by the tasks: one file per folder, replaced in place."""

import datetime as dt
import glob
import os

from seriesforge import schemas
from seriesforge.sources.layers import read_layer, write_layer

SCHEMA = "series_id string, day int, value double"


def _table(spark, path):
    rows = spark.read.schema(SCHEMA).parquet(path).select("series_id", "day", "value").collect()
    return sorted(((r.series_id, r.day, r.value) for r in rows), key=str)


def test_partitions_keep_one_file_each_when_written_again(spark, scratch):
    path = os.path.join(scratch, "layer")
    old = [("21", 1, 1.0), ("21", 2, 2.0), ("0189", 1, 3.0), ("a b/c", 1, 4.0), (None, 1, 5.0)]
    new = [("21", 3, 6.0), ("a b/c", 2, 7.0)]
    write_layer(spark.createDataFrame(old, SCHEMA), path, sort_by=("day",))
    assert _table(spark, path) == sorted(old, key=str)
    write_layer(spark.createDataFrame(new, SCHEMA), path, sort_by=("day",), replace="partitions")
    assert _table(spark, path) == sorted(new + [r for r in old if r[0] in ("0189", None)], key=str)
    assert [os.path.basename(f) for f in glob.glob(f"{path}/series_id=21/*")] == ["part-0.parquet"]
    write_layer(spark.createDataFrame(new, SCHEMA), path)
    assert _table(spark, path) == sorted(new, key=str)


def test_partitions_of_another_writer_are_replaced(spark, scratch):
    path = os.path.join(scratch, "layer")
    spark.createDataFrame([("21", 1, 1.0), ("7", 1, 2.0)], SCHEMA).write.partitionBy("series_id").parquet(path)
    write_layer(spark.createDataFrame([("21", 2, 3.0)], SCHEMA), path, replace="partitions")
    assert _table(spark, path) == [("21", 2, 3.0), ("7", 1, 2.0)]


def test_current_state_is_stored_by_series_and_run_date(spark, scratch):
    path = os.path.join(scratch, "state")
    day, landed = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 12)
    rows = [(1, "0189", day, "TEST", 1, [("30/04/2024", None)], landed), (2, "189", day, "TEST", 0, None, landed)]
    state = spark.createDataFrame(rows, schemas.BRONZE_ENVELOPES)
    write_layer(state, path, partition_by=("series_id", "run_date"), replace="partitions")
    files = {os.path.relpath(f, path) for f in glob.glob(f"{path}/*/*/*")}
    assert files == {f"series_id={s}/run_date=2024-05-01/part-0.parquet" for s in ("0189", "189")}
    assert read_layer(spark, path, schemas.BRONZE_ENVELOPES).orderBy("fetch_id").collect() == state.orderBy("fetch_id").collect()
