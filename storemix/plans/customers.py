"""Customer jobs: appointments that lead to orders, who comes back, how many came and what they buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storemix.config import CUSTOMER_SUMMARY_PERIOD, marts_v1
from storemix.operators import appointments, cohorts, customer_counts, next_purchases, order_status
from storemix.operators.tickets import eligible_lines, identify_tickets
from storemix.plans.baskets import items
from storemix.session import run_date
from storemix.sources.sinks import publish_table, staged
from storemix.sources.tables import read_table

SUMMARY_TABLE = "store_day_customers"


def appointment_sales_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and department: appointments, visits, orders within 180 days and their revenue."""
    tables = ("appointments", "appointment_departments", "order_lines", "ticket_lines")
    return appointments.appointment_sales_funnel(*[read_table(spark, data_dir, name) for name in tables])


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers first seen in a month and store, and how many come back in each later month."""
    lines = eligible_lines(read_table(spark, data_dir, "ticket_lines"), read_table(spark, data_dir, "articles"),
                           marts_v1(run_date(spark)))
    return cohorts.customer_retention_cohorts(identify_tickets(lines))


def customers_of_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a customer summary per store and day, and count customers of every span of months from it."""
    summaries = customer_counts.store_day_summaries(read_table(spark, data_dir, "ticket_lines"), *CUSTOMER_SUMMARY_PERIOD)
    return customer_counts.customers_of_any_period(publish_table(summaries, SUMMARY_TABLE), *CUSTOMER_SUMMARY_PERIOD)


def next_type_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product type, the ten types that most of its buyers buy within 180 days."""
    return next_purchases.next_type_purchases(staged(items(spark, data_dir), "basket-items"))


def customer_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer order with its paid lines, revenue at the till and status."""
    return order_status.customer_order_status(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "ticket_lines"))
