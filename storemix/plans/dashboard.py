"""The published monthly store dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.config import marts_v1
from storemix.operators import dashboard
from storemix.operators.sale_types import monthly_sale_types, ticket_sale_types
from storemix.plans.conversion import conversion_mart
from storemix.plans.sale_types import regrouped_staging
from storemix.session import last_closed_day, run_date
from storemix.sources.sinks import publish_table, staged

DASHBOARD_TABLE = "store_month_dashboard"


def store_month_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard of all closed months, replacing it, and return it."""
    as_of = run_date(spark)
    tickets = ticket_sale_types(regrouped_staging(spark, data_dir, marts_v1(as_of)))
    monthly = monthly_sale_types(tickets.where(F.col("customer_sale_date") <= F.lit(last_closed_day(as_of))))
    # This year's and last year's figures both read the monthly rows.
    return publish_table(dashboard.store_month_dashboard(staged(monthly, "monthly-sale-types"), conversion_mart(spark, data_dir)),
                         DASHBOARD_TABLE)
