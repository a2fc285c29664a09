"""Reads, loads, publishing and period scans."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from storemix.session import last_closed_day
from storemix.sources.sinks import cut_lineage, publish_table, read_published
from storemix.sources.tables import (
    SchemaMismatch,
    load_ticket_lines,
    read_table,
    scan_closed_months,
    table_location,
)
from tests.conftest import data_dir


def test_last_closed_day():
    assert last_closed_day(dt.date(2025, 3, 20)) == dt.date(2025, 2, 28)
    assert last_closed_day(dt.date(2024, 3, 1)) == dt.date(2024, 2, 29)


def test_closed_month_scan_excludes_the_open_month(spark):
    rows = spark.createDataFrame(
        [(dt.date(2025, 2, 28), 1), (dt.date(2025, 3, 1), 1), (dt.date(2022, 12, 31), 1),
         (None, 1)], "dat_vte date, n int")
    got = scan_closed_months(rows, "dat_vte", dt.date(2023, 1, 1), dt.date(2025, 3, 20)).collect()
    assert [r.dat_vte for r in got] == [dt.date(2025, 2, 28)]


def test_load_splits_lines_without_a_full_ticket_id(spark):
    path = table_location(data_dir("odd"), "ticket_lines")
    lines, quarantine = load_ticket_lines(spark, path)
    total = spark.read.parquet(path).count()
    assert lines.count() + quarantine.count() == total
    assert quarantine.where(F.col("num_cai").isNull()).count() == quarantine.count()


def test_load_names_a_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, data_dir("sf0.001"), "ticket_lines").drop("num_cai").write.parquet(
        folder + "/lines")
    with pytest.raises(SchemaMismatch, match="num_cai"):
        load_ticket_lines(spark, folder + "/lines")


def test_load_checks_every_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
    lines = read_table(spark, data_dir("sf0.001"), "ticket_lines").limit(20).coalesce(1)
    lines.withColumn("num_bulvte", F.lit(None).cast("long")).write.parquet(folder)
    assert load_ticket_lines(spark, folder)[0].count() == 20
    lines.drop("mnt_ttcdevbu").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="mnt_ttcdevbu"):
        load_ticket_lines(spark, folder)


def test_load_names_a_column_of_another_type(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
    lines = read_table(spark, data_dir("sf0.001"), "ticket_lines").limit(5)
    lines.withColumn("num_art", F.col("num_art").cast("string")).write.parquet(folder)
    with pytest.raises(SchemaMismatch, match="num_art"):
        load_ticket_lines(spark, folder)


def test_publish_replaces_previous_content(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "x int, extra string")
    publish_table(first, "publish_probe")
    second = spark.createDataFrame([(3,), (3,)], "x int")
    back = publish_table(second, "publish_probe")
    assert back.columns == ["x"]
    assert sorted(r.x for r in read_published(spark, "publish_probe").collect()) == [3, 3]
    publish_table(second, "publish_probe")
    assert read_published(spark, "publish_probe").count() == 2


def test_publish_keeps_types_of_partition_columns(spark):
    rows = spark.createDataFrame([("007", 1, 2)], "code string, big bigint, x int")
    back = publish_table(rows, "partition_probe", partition_by=["code", "big"])
    again = read_published(spark, "partition_probe")
    assert back.schema == again.schema == rows.schema and again.collect() == rows.collect()


def test_failed_publish_leaves_the_old_table(spark):
    good = spark.createDataFrame([(1,)], "x int")
    before = publish_table(good, "failure_probe")
    with pytest.raises(Exception):
        publish_table(good.select(F.raise_error(F.lit("stop")).cast("int").alias("x")), "failure_probe")
    assert [r.x for r in read_published(spark, "failure_probe").collect()] == [1]
    publish_table(spark.createDataFrame([(2,)], "x int"), "failure_probe")
    assert [r.x for r in before.collect()] == [1]


def test_publish_rejects_a_path_as_name(spark):
    with pytest.raises(ValueError):
        publish_table(spark.createDataFrame([(1,)], "x int"), "../elsewhere")


def test_cut_lineage_keeps_every_row_and_drops_the_source_plan(spark):
    lines = spark.read.parquet(f"{data_dir('odd')}/ticket_lines.parquet")
    cut = cut_lineage(lines)
    assert sorted(map(tuple, cut.collect()), key=repr) == sorted(map(tuple, lines.collect()),
                                                                  key=repr)
    assert cut.schema == lines.schema
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "ticket_lines.parquet" not in plan
