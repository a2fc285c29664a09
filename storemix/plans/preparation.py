"""Preparation jobs: product hierarchy, scoped and keyed till lines, loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storemix.config import MART_START, marts_v1
from storemix.operators import products
from storemix.operators import tickets
from storemix.plans.inputs import hierarchy, scoped_lines
from storemix.session import run_date
from storemix.sources.sinks import publish_table as publish
from storemix.sources.tables import load_ticket_lines, read_table, scan_period, table_location

QUARANTINE_TABLE = "ticket_lines_quarantine"
PUBLISHED_CALENDAR = "comparable_dates_published"


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article with its own label and its four hierarchy labels."""
    return hierarchy(spark, data_dir)


def product_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded display labels of the product hierarchy."""
    return products.product_display_labels(hierarchy(spark, data_dir))


def eligible_ticket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till lines of the sale-type mart scope with their hierarchy numbers."""
    return scoped_lines(spark, data_dir, marts_v1(run_date(spark)))


def identify_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every till line keyed by its composite ticket id."""
    return tickets.identify_tickets(read_table(spark, data_dir, "ticket_lines"))


def attach_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every till line with the discount total of its ticket, time, date and article."""
    lines = read_table(spark, data_dir, "ticket_lines")
    out = tickets.attach_discounts(lines, read_table(spark, data_dir, "ticket_discounts"))
    return out.select("dat_vte", "num_ett", "num_tic", "heu_tic", "num_cai", "num_art",
                      "mnt_ttcdevbu", "qte_art", "mnt_rem")


def monthly_discount_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, discounts granted and discount rate per month, store and department."""
    lines = tickets.eligible_lines(read_table(spark, data_dir, "ticket_lines"),
                                   read_table(spark, data_dir, "articles"), marts_v1(run_date(spark)))
    return tickets.monthly_discounts(lines.where("mnt_ttcdevbu > 0"),
                                     read_table(spark, data_dir, "ticket_discounts"))


def scan_ticket_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till lines from 2022-01-01 to the run date."""
    return scan_period(read_table(spark, data_dir, "ticket_lines"), "dat_vte", MART_START,
                       run_date(spark))


def publish_comparable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the comparable-day calendar as a result table and read it back."""
    return publish(read_table(spark, data_dir, "comparable_dates"), PUBLISHED_CALENDAR)


def ticket_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load till lines with the declared schema; lines without a full ticket id
    are written to the quarantine table and left out of the result."""
    lines, quarantine = load_ticket_lines(spark, table_location(data_dir, "ticket_lines"))
    publish(quarantine, QUARANTINE_TABLE)
    return lines
