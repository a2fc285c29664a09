"""Run settings read from the Spark session.

Jobs take their run date and their working folder from the session, so the
same code runs unchanged in tests, in a notebook and on a cluster:

* ``spark.storemix.asOf`` (ISO date) fixes the run date; without it the run
  date is today.  Closed-month jobs end on the last day of the month before
  the run date.
* ``spark.checkpoint.dir`` names the shared folder where jobs write their
  staging and result tables.  It is read, never overridden, when set; only
  when it is unset does :func:`work_dir` fall back to the SQL warehouse.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import SparkSession

AS_OF_KEY = "spark.storemix.asOf"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def run_date(spark: SparkSession) -> dt.date:
    """The run date: ``spark.storemix.asOf`` when set, else today."""
    value = spark.conf.get(AS_OF_KEY, None)
    if value:
        return dt.date.fromisoformat(value.strip())
    return dt.date.today()


def last_closed_day(as_of: dt.date) -> dt.date:
    """Last day of the month before ``as_of``'s month."""
    return as_of.replace(day=1) - dt.timedelta(days=1)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for the tables this library writes.

    It is ``<spark.checkpoint.dir>/storemix`` when the cluster names a
    checkpoint folder, else ``<spark.sql.warehouse.dir>/storemix``.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/storemix"


def table_path(spark: SparkSession, name: str) -> str:
    """Location of the library-owned table ``name`` under :func:`work_dir`."""
    if not _NAME.match(name):
        raise ValueError(f"table name must be a plain identifier, got {name!r}")
    return f"{work_dir(spark)}/tables/{name}"
