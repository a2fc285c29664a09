"""Publishing result tables.

A published table is a Parquet dataset under the library's own folder in
the shared work directory (see :func:`storemix.session.table_path`).
Publishing fully replaces the previous content: each run writes a folder of
its own, and readers take the newest complete one.  A failed run leaves the
table as it was, and a DataFrame read earlier keeps its rows.  Folders of
earlier runs stay until the storage's own retention removes them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storemix.session import table_path, work_dir


def _new_run() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex}"


def publish_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create or fully replace table ``name`` with ``df``'s rows.

    Returns the table as read back, so later stages read the written rows
    instead of recomputing ``df``'s lineage.  ``partition_by`` lays the table
    out in one folder per value, for readers that filter on those columns.
    """
    spark = df.sparkSession
    path, run = table_path(spark, name), _new_run()
    df.write.partitionBy(*partition_by).parquet(f"{path}/rows/{run}")
    # The types, also of partition columns, which folder names alone do not tell.  Written last,
    # they mark the run as complete.
    df.sparkSession.createDataFrame([], df.schema).write.parquet(f"{path}/schemas/{run}")
    return _read_run(spark, path, run)


def _read_run(spark: SparkSession, path: str, run: str) -> DataFrame:
    schema = spark.read.parquet(f"{path}/schemas/{run}").schema
    return spark.read.schema(schema).parquet(f"{path}/rows/{run}").select(*schema.names)


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """Read the newest complete run of a table written by :func:`publish_table`."""
    path = table_path(spark, name)
    done = _complete_runs(spark, f"{path}/schemas")
    if not done:
        raise FileNotFoundError(f"table {name} has not been published")
    return _read_run(spark, path, done[-1])


def _complete_runs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the runs written completely below ``folder``, oldest first."""
    found = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    done = found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found) or []
    return sorted(s.getPath().getParent().getName() for s in done)


def replace_partitions(df: DataFrame, name: str, by: str, values: Collection | None = None) -> DataFrame:
    """Replace some partitions of table ``name`` and leave the files of all others as they are.

    ``by`` is the column that parts the table (a date or a number), and
    ``values`` the partitions to replace; without them the whole table is.
    A replaced partition of which ``df`` has no rows disappears.  Every call
    writes a list of the folders that now make up the table, so readers see
    all of its changes or none.  Returns the table as read back.
    """
    spark = df.sparkSession
    path, run = table_path(spark, name), _new_run()
    exists = values is not None and _complete_runs(spark, f"{path}/lists")
    kept = {v: r for v, r in _partitions(spark, path)[0].items() if v not in set(map(str, values))} if exists else {}
    df.write.partitionBy(by).parquet(f"{path}/parts/run={run}")
    # One row per partition, not per row.
    written = spark.read.schema(df.schema).parquet(f"{path}/parts/run={run}").select(F.col(by).cast("string")).distinct()
    current = kept | {r[0]: run for r in written.collect()}
    rows = [(None, None, by, df.schema.json()), *[(v, r, None, None) for v, r in current.items()]]
    spark.createDataFrame(rows, "value string, run string, part_column string, columns string").write.parquet(f"{path}/lists/{run}")
    return read_partitions(spark, name)


def _partitions(spark: SparkSession, path: str) -> tuple[dict[str, str], str, T.StructType]:
    """Run that wrote each current partition of a table, the parting column and the table's schema."""
    runs = _complete_runs(spark, f"{path}/lists")
    if not runs:
        raise FileNotFoundError(f"no table has been published at {path}")
    rows = spark.read.parquet(f"{path}/lists/{runs[-1]}").collect()
    [(by, columns)] = [(r.part_column, r.columns) for r in rows if r.columns]
    return {r.value: r.run for r in rows if r.run}, by, T.StructType.fromJson(json.loads(columns))


def read_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Read a table written by :func:`replace_partitions`."""
    path = table_path(spark, name)
    current, by, schema = _partitions(spark, path)
    if not current:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/parts/run={run}/{by}={value}" for value, run in current.items()]
    return spark.read.schema(schema).option("basePath", f"{path}/parts").parquet(*folders).select(*schema.names)


def publish_bucketed(df: DataFrame, name: str, by: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` in buckets of equal ``by`` values and return the table, which Spark reads bucket by bucket.

    Jobs that group or join on ``by`` then need no shuffle, however often they
    run.  ``buckets`` defaults to the session's shuffle partitions.  Every call
    writes a table of its own, which the session's catalog keeps as ``name``
    and the run.
    """
    spark, run = df.sparkSession, _new_run()
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{run.replace('-', '_')}"
    # Dealt out beforehand by the same hash, each bucket is one file.
    (df.repartition(count, *by).write.bucketBy(count, *by).format("parquet")
     .option("path", f"{table_path(spark, name)}/buckets/{run}").saveAsTable(table))
    return spark.table(table)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder on the cluster's shared storage and read back.

    Several branches can then read the rows without computing them again,
    Spark knows their size when it plans a join, and a lost executor costs a
    re-read, not a recomputation.  Each call writes a folder of its own.
    """
    path = f"{work_dir(df.sparkSession)}/staging/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once now and written to the checkpoint folder.

    A job that reads ``df`` in several branches (support, pairs, totals)
    then computes it once, and a lost executor recovers from the written
    rows instead of from the sources.  The folder is the context's
    checkpoint directory, set by ``spark.checkpoint.dir``; only when none is
    set is one named under :func:`storemix.session.work_dir`.  Spark deletes
    the files once the returned DataFrame is no longer referenced when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(spark) + "/checkpoints")
    return df.checkpoint(eager=True)
