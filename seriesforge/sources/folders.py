"""Partitioned tables written by the tasks themselves, one file per partition folder.

Spark's own writer pays for every partition twice: on a local or mounted file system Hadoop starts a process to
set each file's permissions, and when all tasks are done, the driver moves one folder after another into place.
With a folder per series, or per series and run date, that takes far longer than the data. So each task stores
its partitions there directly, under one fixed file name: writing a partition again replaces that file in one step.
"""

import os
import re
import sys
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from seriesforge.plans.workspace import materialize

# Values that name a folder as they are; Spark's writer encodes all others.
PLAIN = re.compile(r"[A-Za-z0-9_.-]+")
STORED = "_stored"
TOLD_AT_ONCE = 10_000

# Executors may not have this package installed; the writing code travels with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the tasks' own file functions know it, or None if it lies in another kind of store."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


class TextFile:
    """Lines of a one-column batch as a text file."""

    def __init__(self, path, schema):
        self.file = open(path, "w", encoding="utf-8", newline="")

    def write_batch(self, batch):
        self.file.writelines(f"{line}\n" for line in batch.column(0).to_pylist())

    def close(self):
        self.file.close()


class PartitionFile:
    """The file of one partition, which takes its final name once it is complete."""

    def __init__(self, folder, file_name, writer, schema):
        self.path = os.path.join(folder, file_name)
        self.unfinished = os.path.join(folder, f".{uuid.uuid4().hex}")
        self.writer = writer(self.unfinished, schema)

    def finish(self):
        self.writer.close()
        os.replace(self.unfinished, self.path)


def usable_folder(root: str, keys: list[str], values, file_name: str) -> str | None:
    """The folder of a partition, created if need be; None if it holds other files or its name needs encoding."""
    if not all(value is not None and PLAIN.fullmatch(str(value)) for value in values):
        return None
    folder = os.path.join(root, *(f"{key}={value}" for key, value in zip(keys, values)))
    os.makedirs(folder, exist_ok=True)
    others = [name for name in os.listdir(folder) if name != file_name and not name.startswith(".")]
    return None if others else folder


def runs(batch, keys: list[str]):
    """Start and end of each run of rows with equal keys."""
    if batch.num_rows == 0:
        return []
    change = pa.array([False] * (batch.num_rows - 1), pa.bool_())
    for key in keys:
        column = batch.column(key)
        same = pc.fill_null(pc.equal(column[1:], column[:-1]), False)
        change = pc.or_(change, pc.invert(same))
    starts = [0] + [i + 1 for i in pc.indices_nonzero(change).to_pylist()]
    return zip(starts, starts[1:] + [batch.num_rows])


def told(schema, keys: list[str], partitions: list[tuple]):
    """The keys of stored partitions as a batch of ``schema``, all other columns null."""
    by_key = dict(zip(keys, zip(*partitions)))
    columns = [pa.array(by_key[f.name], f.type) if f.name in by_key else pa.nulls(len(partitions), f.type) for f in schema]
    return marked(pa.RecordBatch.from_arrays(columns, names=schema.names), True)


def marked(batch, stored: bool):
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array([stored] * batch.num_rows, pa.bool_())], names=[*batch.schema.names, STORED])


def write_partitions(rows: DataFrame, root: str, keys, file_name: str, writer=pq.ParquetWriter) -> tuple[DataFrame, DataFrame]:
    """Store ``rows`` below ``root`` in folders ``<key>=<value>``, replacing the partitions present in ``rows``.

    All rows of a partition must follow one another in one task. Returns the keys of the partitions stored, as told by
    the tasks that finished, and the rows not stored, for Spark's writer: those of partitions that hold files of that
    writer or whose names need its encoding, and all rows where tasks cannot reach ``root`` as a folder.
    """
    spark, keys = rows.sparkSession, list(keys)
    base = local_folder(spark, root)
    if base is None:
        return rows.select(*keys).limit(0), rows

    def write(batches):
        current, file, stored, schema = None, None, [], None
        for batch in batches:
            schema = batch.schema
            content = batch.drop_columns(keys)
            for start, end in runs(batch, keys):
                values = tuple(batch.column(key)[start].as_py() for key in keys)
                if values != current:
                    if file:
                        file.finish()
                        stored.append(current)
                    folder = usable_folder(base, keys, values, file_name)
                    current, file = values, PartitionFile(folder, file_name, writer, content.schema) if folder else None
                if file:
                    file.writer.write_batch(content.slice(start, end - start))
                else:
                    yield marked(batch.slice(start, end - start), False)
            if len(stored) >= TOLD_AT_ONCE:
                yield told(schema, keys, stored)
                stored = []
        if file:
            file.finish()
            stored.append(current)
        if stored:
            yield told(schema, keys, stored)

    fields = [StructField(f.name, f.dataType) for f in rows.schema] + [StructField(STORED, BooleanType())]
    done = materialize(rows.mapInArrow(write, StructType(fields)), "written_partitions")
    return done.where(STORED).select(*keys), done.where(~F.col(STORED)).drop(STORED)
