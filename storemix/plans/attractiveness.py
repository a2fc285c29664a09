"""Store attractiveness jobs: monthly customer mix per store.

The job reads seven tables: ``sale_lines``, ``product_nomenclature``,
``pro_snapshots``, ``business_accounts``, ``trade_codes``,
``household_segments`` and ``household_members`` (see
:class:`CustomerTables`).  Each step takes those DataFrames, so the same
code runs on the warehouse tables (:func:`read_customer_tables`) or on any
other source of the same columns.  The period runs from 2023-01-01 to the
last closed month before the run date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storemix.config import ATTRACTIVENESS_START
from storemix.operators import customers as ops
from storemix.session import last_closed_day
from storemix.sources.sinks import publish_table
from storemix.sources.tables import read_table

ATTRACTIVENESS_TABLE = "store_attractiveness"


@dataclass(frozen=True)
class CustomerTables:
    """The inputs of the attractiveness job."""

    sale_lines: DataFrame
    product_nomenclature: DataFrame
    pro_snapshots: DataFrame
    business_accounts: DataFrame
    trade_codes: DataFrame
    household_segments: DataFrame
    household_members: DataFrame


def read_customer_tables(spark: SparkSession, data_dir: str) -> CustomerTables:
    """Read the seven input tables from ``data_dir``."""
    return CustomerTables(*(read_table(spark, data_dir, name) for name in (
        "sale_lines", "product_nomenclature", "pro_snapshots", "business_accounts",
        "trade_codes", "household_segments", "household_members")))


def distinct_sale_lines(t: CustomerTables, as_of: dt.date) -> DataFrame:
    return ops.distinct_sale_lines(t.sale_lines, t.product_nomenclature, ATTRACTIVENESS_START,
                                   last_closed_day(as_of))


def professional_segments(t: CustomerTables) -> DataFrame:
    return ops.professional_segments(t.pro_snapshots, t.business_accounts, t.trade_codes)


def current_professional_segments(t: CustomerTables, as_of: dt.date) -> DataFrame:
    """Professional segments from the run month's snapshot only."""
    return ops.professional_segments(ops.current_snapshots(t.pro_snapshots, as_of),
                                     t.business_accounts, t.trade_codes)


def lifecycle_segments(t: CustomerTables) -> DataFrame:
    return ops.lifecycle_segments(t.household_segments, t.household_members,
                                  ATTRACTIVENESS_START)


def segment_tickets(t: CustomerTables, as_of: dt.date) -> DataFrame:
    return ops.segment_tickets(distinct_sale_lines(t, as_of), professional_segments(t),
                               lifecycle_segments(t))


def store_attractiveness_mart(t: CustomerTables, as_of: dt.date, publish: bool = True) -> DataFrame:
    """The monthly store mart; published (replacing the table) unless told not to."""
    mart = ops.store_attractiveness_mart(segment_tickets(t, as_of))
    return publish_table(mart, ATTRACTIVENESS_TABLE) if publish else mart


def store_month_customers_approx(t: CustomerTables, as_of: dt.date) -> DataFrame:
    return ops.store_month_customers_approx(segment_tickets(t, as_of))
