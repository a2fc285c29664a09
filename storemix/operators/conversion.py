"""Footfall conversion: what share of visitors buy, against last year.

Daily checkouts and daily visitors per store are each aligned with the same
store's value on the comparable day of the previous year (taken from a
calendar table, not an offset), joined, screened for implausible days and
summed per month.  All series are store x day, so after the first
aggregation every stage works on small data; the calendar is a one-row-per-
day dimension that Spark broadcasts when its measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemix.config import CONVERSION_BAND, EXCLUDED_ZONE_TEXT
from storemix.functions import month_start
from storemix.sources.tables import date_between


def calendar(comparable_dates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Comparable-day calendar rows of days in ``[start, end]``."""
    return (comparable_dates.where(date_between("dat_ref", start, end))
            .select(F.col("dat_ref").alias("_cal_day"), F.col("dat_decalcalen").alias("date_n_1")))


def shift_may_first(comparable_dates: DataFrame, days: int = 7) -> DataFrame:
    """Calendar whose comparable day falling on 1 May moves ``days`` days earlier."""
    d = F.col("dat_decalcalen")
    may_first = (F.month(d) == 5) & (F.dayofmonth(d) == 1)
    return comparable_dates.select(
        "dat_ref", F.when(may_first, F.date_sub(d, days)).otherwise(d).alias("dat_decalcalen"))


def daily_checkouts(checkouts: DataFrame, comparable_dates: DataFrame, start: dt.date,
                    end: dt.date) -> DataFrame:
    """Checkouts per store and day of business unit 1, with the comparable day.

    A day listed twice in the calendar with the same comparable day counts
    its rows twice; a null sum becomes 0.
    """
    rows = checkouts.where((F.col("num_bu") == 1) & date_between("dat_vte", start, end))
    cal = calendar(comparable_dates, start, end)
    joined = rows.join(cal, rows["dat_vte"] == cal["_cal_day"], "left")
    return (joined.groupBy("dat_vte", "date_n_1", "num_ett")
            .agg(F.coalesce(F.sum("nbr_pascai"), F.lit(0)).cast("bigint")
                 .alias("nb_pascai_transf")))


def type_footfall(footfall: DataFrame) -> DataFrame:
    """Typed counter feed without staff, passage and unnamed zones.

    The store id becomes an integer when, trimmed, it is a plain decimal
    integer, else null; the date is parsed from ``yyyyMMdd`` (null when
    invalid); ``count_time`` is the first four characters of the time as an
    integer.  Repeated rows stay; the load time is dropped.
    """
    zone = F.col("zone_name")
    kept = footfall.where(zone.isNotNull()
                          & ~F.lower(zone).contains(EXCLUDED_ZONE_TEXT))
    store = F.trim(F.col("store_id"))
    return kept.select(
        F.when(store.rlike(r"^[0-9]+$"), store.try_cast("bigint")).alias("entity_number"),
        F.try_to_date(F.col("date"), "yyyyMMdd").alias("count_date"),
        F.when(F.substring("time", 1, 4).rlike(r"^[0-9]+$"),
               F.substring("time", 1, 4).try_cast("bigint")).alias("count_time"),
        "zone_name", "enters", "exits")


def daily_visitors(typed_feed: DataFrame, comparable_dates: DataFrame, start: dt.date,
                   end: dt.date) -> DataFrame:
    """Visitors entering each store per day, with the comparable day.

    Null entries count as 0; every repeated or resent row counts; rows of
    an unreadable store keep a null store.
    """
    rows = typed_feed.where(date_between("count_date", start, end))
    cal = calendar(comparable_dates, start, end)
    joined = rows.join(cal, rows["count_date"] == cal["_cal_day"], "left")
    return (joined.groupBy("count_date", "date_n_1", "entity_number")
            .agg(F.sum(F.coalesce(F.col("enters"), F.lit(0))).cast("bigint")
                 .alias("nb_visiteurs")))


def align_prior_year(daily: DataFrame, day: str, store: str, measure: str,
                     out: str) -> DataFrame:
    """Add ``out``: the same store's ``measure`` on the row's comparable day.

    The series is first summed per store and day, so each row matches at
    most one prior-year row and keeps its multiplicity.  A missing prior
    day, a null comparable day or a null store gives 0.  The lookup reads
    only ``daily`` itself, so a comparable day outside its period gives 0.
    """
    prior = (daily.where(F.col(store).isNotNull() & F.col(day).isNotNull())
             .groupBy(F.col(store).alias("_p_store"), F.col(day).alias("_p_day"))
             .agg(F.sum(measure).alias("_p_value")))
    joined = daily.join(prior, (daily[store] == prior["_p_store"])
                        & (daily["date_n_1"] == prior["_p_day"]), "left")
    return joined.select(*daily.columns,
                         F.coalesce(F.col("_p_value"), F.lit(0)).cast("bigint").alias(out))


def _plausible(checkouts: Column, visitors: Column, band: tuple[float, float]) -> Column:
    rate = F.try_divide(checkouts.cast("double"), visitors.cast("double"))
    return (visitors.isNotNull() & (visitors != 0)
            & (rate >= F.lit(band[0])) & (rate <= F.lit(band[1])))


def daily_conversion(checkouts: DataFrame, visitors: DataFrame, as_of: dt.date,
                     band: tuple[float, float] = CONVERSION_BAND) -> DataFrame:
    """Per store and day: both years' checkouts and visitors, screened copies
    and the conversion rate.

    ``checkouts`` and ``visitors`` are the aligned daily series (with
    ``*_n_1`` columns).  Checkout days drive a left join on day and store;
    days from the first of ``as_of``'s month on are left out.  Each joined
    row is screened per year: outside ``band`` (or with no or zero visitors)
    its ``_corr`` values are null.
    """
    v = visitors.select(F.col("count_date").alias("_v_day"),
                        F.col("entity_number").alias("_v_store"),
                        "nb_visiteurs", "nb_visiteurs_n_1")
    c = checkouts.where(F.col("dat_vte") < F.lit(as_of.replace(day=1)))
    joined = c.join(v, (c["dat_vte"] == v["_v_day"]) & (c["num_ett"] == v["_v_store"]), "left")
    this_year = _plausible(F.col("nb_pascai_transf"), F.col("nb_visiteurs"), band)
    last_year = _plausible(F.col("nb_pascai_transf_n_1"), F.col("nb_visiteurs_n_1"), band)
    daily = (joined.groupBy("dat_vte", F.col("num_ett").alias("num_mag"))
             .agg(F.sum("nb_pascai_transf").alias("nb_pascai_transf"),
                  F.sum("nb_visiteurs").alias("nb_visiteurs"),
                  F.sum("nb_pascai_transf_n_1").alias("nb_pascai_transf_n_1"),
                  F.sum("nb_visiteurs_n_1").alias("nb_visiteurs_n_1"),
                  F.sum(F.when(this_year, F.col("nb_pascai_transf"))).alias("nb_pascai_transf_corr"),
                  F.sum(F.when(this_year, F.col("nb_visiteurs"))).alias("nb_visiteurs_corr"),
                  F.sum(F.when(last_year, F.col("nb_pascai_transf_n_1")))
                  .alias("nb_pascai_transf_n_1_corr"),
                  F.sum(F.when(last_year, F.col("nb_visiteurs_n_1"))).alias("nb_visiteurs_n_1_corr")))
    rate = F.try_divide(F.col("nb_pascai_transf_corr").cast("double"),
                        F.col("nb_visiteurs_corr").cast("double"))
    return daily.withColumn(
        "tx_transfo", F.when((rate >= F.lit(band[0])) & (rate <= F.lit(band[1])), rate))


# Each base measure with its other-year counterpart, in output order.
LIKE_FOR_LIKE_PAIRS = (
    ("nb_pascai_transf", "nb_pascai_transf_n_1"),
    ("nb_visiteurs", "nb_visiteurs_n_1"),
    ("nb_pascai_transf_corr", "nb_pascai_transf_n_1_corr"),
    ("nb_visiteurs_corr", "nb_visiteurs_n_1_corr"),
    ("nb_pascai_transf_n_1", "nb_pascai_transf"),
    ("nb_visiteurs_n_1", "nb_visiteurs"),
    ("nb_pascai_transf_n_1_corr", "nb_pascai_transf_corr"),
    ("nb_visiteurs_n_1_corr", "nb_visiteurs_corr"),
)
MEASURE_COLUMNS = tuple(c for base, _ in LIKE_FOR_LIKE_PAIRS for c in (base, base + "_up"))


def like_for_like(daily: DataFrame) -> DataFrame:
    """Eight ``_up`` columns: each measure kept only where its other-year
    counterpart is not null."""
    cols = []
    for base, other in LIKE_FOR_LIKE_PAIRS:
        cols += [F.col(base).cast("bigint").alias(base),
                 F.when(F.col(other).isNotNull(), F.col(base)).cast("bigint").alias(base + "_up")]
    return daily.select("dat_vte", "num_mag", *cols)


def monthly_conversion_mart(like: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Month x store sums of the sixteen daily measures, ``start`` to ``end``.

    A month where a column is null every day sums to null.
    """
    rows = like.where(date_between("dat_vte", start, end))
    return (rows.groupBy(month_start(F.col("dat_vte")).alias("mois"), "num_mag")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in MEASURE_COLUMNS]))
