"""Footfall conversion jobs, from 2023-01-01 to the last closed month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.config import CONVERSION_START, FRANCHISED_STORES
from storemix.operators import conversion as ops
from storemix.session import last_closed_day, run_date
from storemix.sources.sinks import publish_table
from storemix.sources.tables import read_table, scan_closed_months as scan_closed

CONVERSION_TABLE = "store_conversion"


def _period(spark: SparkSession) -> tuple[dt.date, dt.date, dt.date]:
    as_of = run_date(spark)
    return CONVERSION_START, last_closed_day(as_of), as_of


def _calendar(spark: SparkSession, data_dir: str, may_shift: bool) -> DataFrame:
    cal = read_table(spark, data_dir, "comparable_dates")
    return ops.shift_may_first(cal) if may_shift else cal


def footfall_feed_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people-counter feed typed, without staff and passage zones."""
    return ops.type_footfall(read_table(spark, data_dir, "footfall"))


def _checkouts(spark: SparkSession, data_dir: str, may_shift: bool = False) -> DataFrame:
    start, end, _ = _period(spark)
    return ops.daily_checkouts(read_table(spark, data_dir, "store_day_checkouts"),
                               _calendar(spark, data_dir, may_shift), start, end)


def _visitors(spark: SparkSession, data_dir: str, may_shift: bool = False) -> DataFrame:
    start, end, _ = _period(spark)
    return ops.daily_visitors(footfall_feed_typing(spark, data_dir),
                              _calendar(spark, data_dir, may_shift), start, end)


def daily_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts per store and day with the comparable prior-year day."""
    return _checkouts(spark, data_dir).select("dat_vte", "date_n_1", "num_ett",
                                              "nb_pascai_transf")


def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per store and day with the comparable prior-year day."""
    return _visitors(spark, data_dir).select("count_date", "date_n_1", "entity_number",
                                             "nb_visiteurs")


def _aligned(spark: SparkSession, data_dir: str, may_shift: bool) -> tuple[DataFrame, DataFrame]:
    checkouts = ops.align_prior_year(_checkouts(spark, data_dir, may_shift), "dat_vte", "num_ett",
                                     "nb_pascai_transf", "nb_pascai_transf_n_1")
    visitors = ops.align_prior_year(_visitors(spark, data_dir, may_shift), "count_date",
                                    "entity_number", "nb_visiteurs", "nb_visiteurs_n_1")
    return checkouts, visitors


def align_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both daily series with the same store's value on the comparable day."""
    checkouts, visitors = _aligned(spark, data_dir, may_shift=False)
    c = checkouts.select(F.lit("checkouts").alias("series"), F.col("dat_vte").alias("day"),
                         "date_n_1", F.col("num_ett").alias("store"),
                         F.col("nb_pascai_transf").alias("value"),
                         F.col("nb_pascai_transf_n_1").alias("value_n_1"))
    v = visitors.select(F.lit("visitors").alias("series"), F.col("count_date").alias("day"),
                        "date_n_1", F.col("entity_number").alias("store"),
                        F.col("nb_visiteurs").alias("value"),
                        F.col("nb_visiteurs_n_1").alias("value_n_1"))
    return c.unionByName(v)


def _daily(spark: SparkSession, data_dir: str, may_shift: bool = False) -> DataFrame:
    checkouts, visitors = _aligned(spark, data_dir, may_shift)
    return ops.daily_conversion(checkouts, visitors, _period(spark)[2])


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day: both years, screened copies and the conversion rate."""
    return _daily(spark, data_dir)


def like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day, each measure kept where its other-year value exists."""
    return ops.like_for_like(_daily(spark, data_dir))


def conversion_mart(spark: SparkSession, data_dir: str, may_shift: bool = False,
                    excluded_stores: Sequence[int] = ()) -> DataFrame:
    """The monthly conversion mart, computed but not published.

    No measure of one store depends on another, so ``excluded_stores`` leave
    at the daily rows.  A null store is no listed store and stays.
    """
    start, end, _ = _period(spark)
    daily = _daily(spark, data_dir, may_shift)
    if excluded_stores:
        listed = F.col("num_mag").isin(list(excluded_stores))
        daily = daily.where(~F.coalesce(listed, F.lit(False)))
    return ops.monthly_conversion_mart(ops.like_for_like(daily), start, end)


def monthly_conversion_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly conversion table, replacing it, and return it."""
    return publish_table(conversion_mart(spark, data_dir), CONVERSION_TABLE)


def conversion_mart_may_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the conversion table with 1 May comparable days moved a week back."""
    return publish_table(conversion_mart(spark, data_dir, may_shift=True),
                         CONVERSION_TABLE + "_may_shift")


def conversion_mart_without_franchised_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the conversion table of the company's own stores."""
    return publish_table(conversion_mart(spark, data_dir, excluded_stores=FRANCHISED_STORES),
                         CONVERSION_TABLE + "_own_stores")


def footfall_conversion_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh of the published conversion table (checkouts, visitors, both
    years, raw, screened and like-for-like)."""
    return monthly_conversion_mart(spark, data_dir)


def comparable_calendar_may_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparable-day calendar with 1 May comparable days moved a week back."""
    return ops.shift_may_first(read_table(spark, data_dir, "comparable_dates"))


def scan_closed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store checkout rows from 2023-01-01 to the last closed month."""
    return scan_closed(read_table(spark, data_dir, "store_day_checkouts"), "dat_vte",
                       CONVERSION_START, run_date(spark))
