"""Intraday KPI jobs: tickets, revenue and quantity per store and quarter hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storemix.config import INTRADAY_PRIOR_YEAR, IntradayParams, intraday_scope
from storemix.operators import intraday as ops
from storemix.plans.inputs import keyed_lines


def _timed(spark: SparkSession, data_dir: str, params: IntradayParams,
           split_null_ids_by_clock: bool) -> DataFrame:
    keyed = keyed_lines(spark, data_dir, intraday_scope(params.start, params.end),
                        keep=("heu_tic",))
    return ops.timed_tickets(keyed, params, split_null_ids_by_clock)


def timed_tickets(spark: SparkSession, data_dir: str,
                  params: IntradayParams = IntradayParams()) -> DataFrame:
    """Tickets of the intraday scope with their clock time, sign, revenue and quantity."""
    return _timed(spark, data_dir, params, split_null_ids_by_clock=False)


def quarter_hour_store_kpis(spark: SparkSession, data_dir: str,
                            params: IntradayParams = IntradayParams()) -> DataFrame:
    """Net tickets, revenue and quantity per store, day and quarter hour."""
    return ops.quarter_hour_kpis(_timed(spark, data_dir, params, split_null_ids_by_clock=True),
                                 params.minutes)


def quarter_hour_kpis_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter-hour KPIs on the comparable days of the previous year."""
    return quarter_hour_store_kpis(spark, data_dir, INTRADAY_PRIOR_YEAR)
