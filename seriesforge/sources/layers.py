"""Silver and gold as Parquet tables partitioned by series.

A whole-table rebuild replaces the table (static overwrite). An incremental update replaces only
the series it touches (dynamic overwrite). Rows are clustered by series before the write, so each
series folder gets one file per writing task instead of one per input partition. Reads always use
the declared schema, which keeps the series folder values as text.
"""

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriesforge.sources.folders import write_partitions

FILE_NAME = "part-0.parquet"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_parallelism(spark: SparkSession) -> int:
    """Number of tasks that write a partitioned table.

    Given explicitly, because adaptive execution would otherwise merge a small shuffle into one
    task, which then writes every partition folder by itself; one folder per series and run date
    turns that into thousands of sequential file creations. The session's shuffle partition count
    (sized for the cluster) or its core count, whichever is larger.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        cores = 1
    return max(shuffle, cores)


def write_layer(
    df: DataFrame,
    path: str,
    partition_by=("series_id",),
    sort_by=(),
    replace: str = "table",
    tasks: int | None = None,
    spread_by=(),
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    ``replace='table'`` replaces the whole table; ``replace='partitions'`` replaces only the
    partitions present in ``df`` and keeps the others. ``tasks`` sets the number of writing tasks
    (by default :func:`write_parallelism`). ``spread_by`` names further columns over which the rows of
    one partition are dealt to several tasks, for partitions that may be large.
    """
    mode = {"table": "static", "partitions": "dynamic"}[replace]
    cols = list(partition_by)
    out = df.repartition(tasks or write_parallelism(df.sparkSession), *cols, *spread_by) if cols else df
    if sort_by or (cols and not spread_by):
        out = out.sortWithinPartitions(*cols, *sort_by)

    def save(rows, mode):
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
        (writer.partitionBy(*cols) if cols else writer).parquet(path)

    if cols and not spread_by:
        if replace == "table":
            save(df.limit(0), mode)  # empties the table
        _, out = write_partitions(out, path, cols, FILE_NAME)
        mode = "dynamic"
    save(out, mode)


@contextmanager
def listing_by_core(spark: SparkSession):
    """Lists folders in a few tasks per core. Spark takes one task per folder, up to 10,000, which cost more than the listing."""
    before = spark.conf.get(LISTING_TASKS, None)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS) if before is None else spark.conf.set(LISTING_TASKS, before)


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored layer with its declared schema (partition columns included), columns in schema
    order."""
    with listing_by_core(spark):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_layer_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored layer, or no rows if nothing was stored at ``path`` yet. Other errors are raised."""
    try:
        return read_layer(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
