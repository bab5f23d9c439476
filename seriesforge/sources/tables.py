"""Parquet tables of the refinery, read with declared schemas.

A declared schema keeps ids as text and lets Spark prune columns and push filters into the scan
without sampling files to infer types.
"""

from pyspark.sql import DataFrame, SparkSession

from seriesforge import schemas

TABLE_SCHEMAS = {
    "bronze_envelopes": schemas.BRONZE_ENVELOPES,
    "fetch_responses": schemas.FETCH_RESPONSES,
    "bronze_files": schemas.BRONZE_FILES,
    "series_catalog": schemas.SERIES_CATALOG,
    "ingest_schedules": schemas.INGEST_SCHEDULES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
