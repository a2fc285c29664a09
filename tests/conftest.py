"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    # Spark reads this folder when the session starts; one that the machine names already stays.
    folder = SparkConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.checkpoint.dir", folder)
               .appName("storemix-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def normalise(rows) -> list[tuple]:
    """Rows as sorted tuples with decimals as floats and floats rounded."""
    def norm(v):
        if isinstance(v, decimal.Decimal):
            return float(v)
        if isinstance(v, float):
            return round(v, 9)
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` on DuckDB over the Parquet tables of ``folder`` as views."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{folder}/{f}')")
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()
