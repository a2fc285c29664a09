"""Sale-type mart jobs.

The refresh builds the ticket staging table from till lines, orders, slips
and appointments, applies the one-hop regrouping exactly once, publishes the
staging table, and publishes the store, department and sub-department marts
computed from it.  The single jobs below expose each stage.

Two scopes exist: ``v1`` leaves out service articles and unknown articles,
``v2`` keeps them and decides the department mart's sale type inside each
department.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.config import LineScope, marts_v1, marts_v2
from storemix.operators import documents as docs
from storemix.operators import sale_types as st
from storemix.operators.tickets import identify_tickets
from storemix.operators.tickets import ticket_totals as ticket_totals_op
from storemix.plans.inputs import keyed_lines, scoped_lines
from storemix.session import last_closed_day, run_date
from storemix.sources.sinks import publish_bucketed, publish_table, staged
from storemix.sources.tables import read_table

STAGING_TABLE = {"marts_v1": "ticket_staging", "marts_v2": "ticket_staging_v2"}


def _scope(spark: SparkSession, version: int, end: dt.date | None = None) -> LineScope:
    as_of = end or run_date(spark)
    return marts_v1(as_of) if version == 1 else marts_v2(as_of)


def _lines_by_order(spark: SparkSession, data_dir: str, scope: LineScope, lines: DataFrame | None = None,
                    partitioned: bool = False) -> tuple[DataFrame, DataFrame]:
    """Keyed lines with an order number, less web pickups, and those without one.

    Most lines have no order number.  They can match no order, so they stay out
    of every join with orders.  ``partitioned`` deals them by customer and day
    for the regrouping, and the others by order line for the joins with orders.
    """
    lines = scoped_lines(spark, data_dir, scope, lines)
    ordered, loose = lines.where("num_cde is not null"), lines.where("num_cde is null")
    if partitioned:
        ordered, loose = docs.partition_by_order_line(ordered), docs.partition_by_customer_day(loose)
    ordered, loose = (identify_tickets(part, keep=("num_ray", "num_sray", "num_typ")) for part in (ordered, loose))
    return docs.exclude_web_pickups(ordered, read_table(spark, data_dir, "order_lines")), loose


def _attended(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.attended_appointments(read_table(spark, data_dir, "appointments"),
                                      read_table(spark, data_dir, "appointment_departments"))


def _linked_parts(spark: SparkSession, data_dir: str, scope: LineScope,
                  lines: DataFrame | None = None) -> tuple[tuple[DataFrame, DataFrame], DataFrame]:
    """Staging rows before regrouping, those with a document and the others, and
    the rows with an order number, whose slip attributes are left out.

    The ordered rows are few.  They are written once, for all rows and for the
    regrouping both need them.  Few rows have a slip number too, and only these
    are joined with all slips.  The others, most of all rows, have number 0 and
    could only match slips of that number, of which there are hardly any; so
    they stay partitioned by customer and day, as the regrouping needs them.
    """
    attended = _attended(spark, data_dir)
    ordered, loose = map(docs.ticket_article_totals, _lines_by_order(spark, data_dir, scope, lines, partitioned=True))
    orders = docs.attribute_orders(read_table(spark, data_dir, "order_lines"), attended)
    slips = docs.attribute_sales_slips(read_table(spark, data_dir, "sales_slips"), attended)
    ordered = staged(docs.link_orders(ordered, orders), "ordered-rows")
    numbered = F.coalesce("num_bulvte", F.lit(0)) != 0
    with_slip = ordered.where(numbered).unionByName(loose.where(numbered), allowMissingColumns=True)
    unnumbered_slips = staged(slips.where("num_bve = 0"), "unnumbered-slips")
    with_slip = docs.link_slips(with_slip, slips.where("num_bve != 0"))
    without = [docs.link_slips(rows.where(~numbered), unnumbered_slips) for rows in (ordered, loose)]
    return (_union(with_slip, without[0]), without[1]), ordered


def _union(documented: DataFrame, others: DataFrame) -> DataFrame:
    return documented.unionByName(others, allowMissingColumns=True)


def _linked(spark: SparkSession, data_dir: str, scope: LineScope,
            lines: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`_linked_parts` together, and those with an order number."""
    parts, ordered = _linked_parts(spark, data_dir, scope, lines)
    return _union(*parts), ordered


def regrouped_staging(spark: SparkSession, data_dir: str, scope: LineScope,
                      lines: DataFrame | None = None) -> DataFrame:
    """The linked staging rows after the one-hop regrouping, not published.

    ``lines`` takes the place of the folder's till lines if given.

    Only rows with an order number can draw others into their ticket.
    """
    parts, ordered = _linked_parts(spark, data_dir, scope, lines)
    return _union(*[docs.regroup_tickets(part, ordered, (scope.start, scope.end)) for part in parts])


def _mart_rows(spark: SparkSession, data_dir: str, scope: LineScope) -> DataFrame:
    """The regrouped rows as the marts read them, moved once, by ticket."""
    return st.partition_by_ticket(st.marked_rows(regrouped_staging(spark, data_dir, scope)))


def build_staging(spark: SparkSession, data_dir: str, scope: LineScope,
                  table: str | None = None) -> DataFrame:
    """Regroup the linked staging rows once and publish them; return the table."""
    return publish_table(regrouped_staging(spark, data_dir, scope),
                         table or STAGING_TABLE.get(scope.name, f"staging_{scope.name}"))


# Single stages ---------------------------------------------------------------

def exclude_web_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till lines of the v1 scope, keyed, without lines that collect a web order."""
    ordered, loose = _lines_by_order(spark, data_dir, _scope(spark, 1))
    return ordered.union(loose).select(
        "customer_sale_id", "customer_sale_date", "entity_number", "client_id", "num_cde",
        "num_ligcde", "num_bulvte", "num_art", "num_ray", "num_sray", "num_typ",
        "ca_ttc", "ca_ht", "marge", "qte")


def ticket_article_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures summed per ticket, customer, document line, date, store and article."""
    return docs.ticket_article_totals(exclude_web_pickups(spark, data_dir))


def attended_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer, date and department of attended appointments."""
    return _attended(spark, data_dir)


def attribute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote and appointment flags per order line."""
    return docs.attribute_orders(read_table(spark, data_dir, "order_lines"),
                                 _attended(spark, data_dir))


def attribute_sales_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote and appointment flags per sales slip line."""
    return docs.attribute_sales_slips(read_table(spark, data_dir, "sales_slips"),
                                      _attended(spark, data_dir))


def link_sales_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows before regrouping: ticket totals with their documents."""
    return _linked(spark, data_dir, _scope(spark, 1))[0]


def regroup_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regroup order-day purchases into the order's ticket and publish the staging table."""
    staged = build_staging(spark, data_dir, _scope(spark, 1))
    return staged.select("customer_sale_id", "customer_sale_id_origin", "customer_sale_date",
                         "client_id", "entity_number", "num_art", "num_cde", "ca_ttc")


def classify_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document flags and sale type per regrouped ticket (v1 scope)."""
    return st.classify_tickets(regrouped_staging(spark, data_dir, _scope(spark, 1)))


def classify_ticket_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document flags and sale type per regrouped ticket and department (v2 scope)."""
    return st.classify_tickets(regrouped_staging(spark, data_dir, _scope(spark, 2)), by=["num_ray"])


def service_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cutting-service tickets and revenue per month, store and department."""
    return st.service_penetration(_mart_rows(spark, data_dir, _scope(spark, 1)), prepared=True)


def ticket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticket sums, sign, distinct articles and departments (v1 scope)."""
    return ticket_totals_op(keyed_lines(spark, data_dir, _scope(spark, 1)))


def bucketed_ticket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the till lines in buckets of whole tickets and sum the tickets without a shuffle.

    Further reports per ticket can read the same buckets.
    """
    lines = keyed_lines(spark, data_dir, _scope(spark, 1))
    return ticket_totals_op(publish_bucketed(lines, "till_lines_by_ticket", ["customer_sale_id"]))


def department_ticket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket and department sums, sign and distinct articles (v1 scope)."""
    return ticket_totals_op(keyed_lines(spark, data_dir, _scope(spark, 1)), by=["num_ray"])


# Marts -----------------------------------------------------------------------

def store_mart(staged: DataFrame, prepared: bool = False) -> DataFrame:
    return st.sale_type_mart(staged, prepared=prepared)


def department_mart(staged: DataFrame, local_sale_type: bool = False,
                    prepared: bool = False) -> DataFrame:
    return st.sale_type_mart(staged, levels=["num_ray"], local_sale_type=local_sale_type,
                             with_service=True, prepared=prepared)


def subdepartment_mart(staged: DataFrame, prepared: bool = False) -> DataFrame:
    return st.sale_type_mart(staged, levels=["num_ray", "num_sray"], prepared=prepared)


def store_sale_type_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month x store sale-type mart (v1 scope)."""
    return store_mart(_mart_rows(spark, data_dir, _scope(spark, 1)), prepared=True)


def department_sale_type_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month x store x department mart with the whole ticket's sale type (v1 scope)."""
    return department_mart(_mart_rows(spark, data_dir, _scope(spark, 1)), prepared=True)


def department_local_sale_type_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month x store x department mart, sale type decided per department (v2 scope)."""
    return department_mart(_mart_rows(spark, data_dir, _scope(spark, 2)), local_sale_type=True, prepared=True)


def subdepartment_sale_type_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month x store x department x sub-department mart (v1 scope)."""
    return subdepartment_mart(_mart_rows(spark, data_dir, _scope(spark, 1)), prepared=True)


# Refreshes -------------------------------------------------------------------

MART_TABLES = ("store_sale_types", "department_sale_types",
               "subdepartment_sale_types")


def _refresh(spark: SparkSession, data_dir: str, scope: LineScope, suffix: str,
             local_departments: bool) -> DataFrame:
    staging_name = "ticket_staging" + suffix
    staged = build_staging(spark, data_dir, scope, staging_name)
    # The three marts share one set of rows, with whole tickets in each partition.
    shared = st.partition_by_day(st.marked_rows(staged)).persist(
        StorageLevel.MEMORY_AND_DISK)
    marts = {
        MART_TABLES[0] + suffix: store_mart(shared, prepared=True),
        MART_TABLES[1] + suffix: department_mart(shared, local_sale_type=local_departments,
                                                 prepared=True),
        MART_TABLES[2] + suffix: subdepartment_mart(shared, prepared=True),
    }
    report = [_summary(staging_name, staged)]
    for name, mart in marts.items():
        report.append(_summary(name, publish_table(mart, name)))
    shared.unpersist()
    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    return out


def _summary(name: str, table: DataFrame) -> DataFrame:
    """One row describing a published table: name, rows and total revenue."""
    return table.agg(F.count(F.lit(1)).alias("rows"),
                     F.sum("ca_ttc").cast("decimal(38,2)").alias("ca_ttc")).select(
        F.lit(name).alias("table_name"), "rows", "ca_ttc")


def sale_type_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging table and the three sale-type marts (v1 scope).

    Returns one row per published table with its row count and revenue.
    """
    return _refresh(spark, data_dir, _scope(spark, 1), "", local_departments=False)


def sale_type_marts_refresh_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh on the v2 scope (services kept, department sale type per department)."""
    return _refresh(spark, data_dir, _scope(spark, 2), "_v2", local_departments=True)


def sale_type_marts_closed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The v1 refresh ending on the last day of the month before the run date."""
    end = last_closed_day(run_date(spark))
    return _refresh(spark, data_dir, _scope(spark, 1, end), "_mois_clos", local_departments=False)
