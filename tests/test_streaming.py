"""Streaming jobs: same result as the batch jobs, across restarts and late files."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as M

from pyspark.sql import functions as F

from storemix.operators import closings, conversion
from storemix.plans import intraday
from storemix.sources.tables import read_table
from storemix.streaming import jobs
from tests.conftest import data_dir, normalise


def _batch_daily_visitors(spark, folder):
    typed = conversion.type_footfall(read_table(spark, folder, "footfall"))
    return (typed.groupBy("count_date", "entity_number")
            .agg(F.sum(F.coalesce("enters", F.lit(0))).cast("bigint").alias("nb_visiteurs")))


def test_empty_source_gives_an_empty_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = jobs.daily_visitors_stream(spark, root + "/*/*.parquet")
    assert out.columns == ["count_date", "entity_number", "nb_visiteurs"] and out.count() == 0


def test_daily_visitors_resume_after_a_stop(spark):
    folder = data_dir("odd")
    feed = read_table(spark, folder, "footfall")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = root + "/*/*.parquet"
    # Rows loaded later (late or resent) arrive in a second file after a stop.
    cut = feed.agg(F.percentile_approx("recu_le", 0.7)).collect()[0][0]
    feed.where(F.col("recu_le") <= F.lit(cut)).write.parquet(root + "/batch1")
    first = jobs.daily_visitors_stream(spark, source)
    assert first.count() > 0
    feed.where(F.col("recu_le") > F.lit(cut)).write.parquet(root + "/batch2")
    second = jobs.daily_visitors_stream(spark, source)
    want = normalise(_batch_daily_visitors(spark, folder).collect())
    assert normalise(second.select("count_date", "entity_number", "nb_visiteurs").collect()) == want
    again = jobs.daily_visitors_stream(spark, source)
    assert normalise(again.collect()) == want


def test_quarter_hour_kpis_sign_tickets_split_across_files(spark):
    folder = data_dir("odd")
    lines = read_table(spark, folder, "ticket_lines")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = root + "/*/*.parquet"
    # Split every ticket's lines over two files by article parity.
    lines.where(F.col("num_art") % 2 == 0).write.parquet(root + "/batch1")
    jobs.quarter_hour_kpis_stream(spark, source, read_table(spark, folder, "articles"),
                                  read_table(spark, folder, "nomenclature_labels"))
    lines.where(F.col("num_art") % 2 != 0).write.parquet(root + "/batch2")
    got = jobs.quarter_hour_kpis_stream(spark, source, read_table(spark, folder, "articles"),
                                        read_table(spark, folder, "nomenclature_labels"))
    want = intraday.quarter_hour_store_kpis(spark, folder)
    assert normalise(got.collect()) == normalise(want.collect())


def test_closings_of_one_day(spark):
    """A till without number, a refund, a time with minute 73 and a ticket in two deliveries."""
    day = dt.date(2024, 3, 5)
    tickets = [(45, day, 3, 1, 90000, M(10)), (45, day, 3, 1, 90000, M(-30)), (45, day, 3, 2, 91530, None), (45, day, 3, 3, 120001, M(5)),
               (45, day, 3, 4, 97300, M(1)), (45, day, None, 1, 97300, None), (45, day, 4, 1, 235959, M(2)), (45, day, 4, 2, 235959, M(2))]
    got = closings.till_day_closings(spark.createDataFrame(
        tickets, "num_ett long, dat_vte date, num_cai long, num_tic long, heu_tic long, ca_ttc decimal(28,2)"))
    assert sorted((tuple(r)[2:] for r in got.collect()), key=repr) == [
        (3, 4, 1, M(-14), "09:00:00", "12:00:01", 9871), (4, 2, 0, M(4), "23:59:59", "23:59:59", 0), (None, 1, 0, None, None, None, None)]


def test_late_lines_correct_closed_days_and_leave_other_weeks(spark):
    lines = read_table(spark, data_dir("odd"), "ticket_lines").where("dat_vte >= '2025-02-15'")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = root + "/*/*.parquet"
    assert jobs.till_closings_stream(spark, source).count() == 0
    is_late = F.coalesce((F.col("dat_vte") == "2025-02-20") & (F.col("num_art") % 2 == 0), F.lit(False))
    lines.where(~is_late).write.parquet(root + "/batch1")
    files = set(jobs.till_closings_stream(spark, source).inputFiles())
    lines.where(is_late).write.parquet(root + "/batch2")
    got = jobs.till_closings_stream(spark, source)
    want = normalise(closings.till_day_closings(closings.till_tickets(lines)).collect())
    assert want and normalise(got.collect()) == want
    assert {f.split("semaine=")[1][:10] for f in files - set(got.inputFiles())} == {"2025-02-17"}
    assert normalise(jobs.till_closings_stream(spark, source).collect()) == want
