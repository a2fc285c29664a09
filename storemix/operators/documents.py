"""Sales documents: web pickups, orders, slips and appointments linked to tickets.

These operators build the ticket staging rows of the sale-type marts: till
lines summed per ticket and article, with the order line and sales slip they
pay and whether those documents came from a project quote and followed an
appointment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemix.config import APPOINTMENT_WINDOW_DAYS, ATTENDED_STATUS
from storemix.functions import any_flag
from storemix.operators.joins import deal_out, left_join_present
from storemix.sources.tables import date_between

MONEY = "decimal(28,2)"

TICKET_ARTICLE_KEYS = ("customer_sale_id", "client_id", "num_cde", "num_bulvte", "num_ligcde",
                       "customer_sale_date", "entity_number", "num_art", "num_ray", "num_sray",
                       "num_typ")


def exclude_web_pickups(keyed: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Drop till lines that only collect a web order.

    A line goes when a web-pickup order line (``top_web_retrait = 1``) has the
    same paying store, order number, article and customer, and the next line
    number (order lines count from 0, till lines from 1).  Plain equality:
    anonymous lines and lines without an order stay.  An anti join keeps the
    multiplicity of kept lines and drops a line once however many order lines
    match.  It deals lines by the keys of :func:`link_orders`, so a job that
    does both moves them once.
    """
    pickups = (order_lines.where(F.col("top_web_retrait") == 1)
               .select(F.col("num_ett_tic").alias("_p_store"),
                       F.col("num_trn").alias("_p_order"),
                       F.col("num_art").alias("_p_art"),
                       F.col("num_rgrpcli").alias("_p_client"),
                       (F.col("num_ligtrn") + 1).alias("_p_line"))
               .distinct())
    cond = ((F.col("entity_number") == F.col("_p_store")) & (F.col("num_cde") == F.col("_p_order"))
            & (F.col("num_art") == F.col("_p_art")) & (F.col("client_id") == F.col("_p_client"))
            & (F.col("num_ligcde") == F.col("_p_line")))
    return keyed.join(pickups, cond, "left_anti")


def partition_by_customer_day(lines: DataFrame) -> DataFrame:
    """Hash-partition till lines, not yet keyed, by customer, store and day.

    :func:`ticket_article_totals` and :func:`regroup_tickets` then move them no
    more.  Anonymous lines spread over stores and days.  The long ticket id is
    best added afterwards.
    """
    return deal_out(lines, "num_rgrpcli", "num_ett", "dat_vte")


def partition_by_order_line(lines: DataFrame) -> DataFrame:
    """Hash-partition till lines, not yet keyed, by the order line they pay.

    :func:`exclude_web_pickups` and :func:`link_orders` then move them no more,
    and the long ticket id is added afterwards.
    """
    return deal_out(lines, "num_ett", "num_cde", "num_art", "num_rgrpcli", "num_ligcde")


def ticket_article_totals(lines: DataFrame) -> DataFrame:
    """Sum the four measures per ticket, customer, document line, date, store,
    article and hierarchy; nulls group as equal values.

    ``customer_sale_id_origin`` keeps the original id through regrouping.
    """
    return (lines.groupBy(*TICKET_ARTICLE_KEYS)
            .agg(F.sum("ca_ttc").alias("ca_ttc"), F.sum("ca_ht").alias("ca_ht"),
                 F.sum("marge").alias("marge"), F.sum("qte").alias("qte"))
            .select("customer_sale_id", F.col("customer_sale_id").alias("customer_sale_id_origin"),
                    "client_id", "num_cde", "num_bulvte", "num_ligcde", "customer_sale_date",
                    "entity_number", "num_art", "num_ray", "num_sray", "num_typ",
                    "ca_ttc", "ca_ht", "marge", "qte"))


def attended_appointments(appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct (customer, appointment date, department) of kept appointments.

    An appointment counts when its customer is known, it is not cancelled
    (a null flag fails) and its status is exactly ``Venu`` or null.  Its type
    maps to departments exactly; an unmapped type is dropped and a type with
    two departments gives both.
    """
    kept = appointments.where(
        F.col("customer_group_number").isNotNull()
        & (F.col("appointment_canceled_flag") == 0)
        & (F.col("appointment_status").isNull()
           | (F.col("appointment_status") == ATTENDED_STATUS)))
    return (kept.join(departments, kept["calendar_sub_type"] == departments["nom_du_rdv"], "inner")
            .select("customer_group_number", "appointment_begin_date", "numrayon")
            .distinct())


def _attribute(docs: DataFrame, attended: DataFrame, keys: list[str], suffix: str,
               days: int) -> DataFrame:
    """Flags per distinct document line: from a quote; from a quote and after an
    appointment; after any appointment.

    An appointment matches when it is the same customer and department and
    the document is dated 0 to ``days`` days after it.  Time is cut into blocks
    of ``days`` + 1 days.  A document then matches if the first appointment of
    its own block is not after it, or if the last one of the block before is
    recent enough, so it joins at most one row however many appointments the
    customer has.
    """
    day = F.unix_date("appointment_begin_date")
    block = F.floor(day / (days + 1))
    later = F.col("_later") == 1
    appt = (attended.select(F.col("customer_group_number").alias("_cust"), F.col("numrayon").alias("_ray"),
                            day.alias("_begin"), block.alias("_own"),
                            F.explode(F.array(F.lit(0), F.lit(1))).alias("_later"))
            .groupBy("_cust", "_ray", (F.col("_own") + F.col("_later")).alias("_appt_block"))
            .agg(F.min(F.when(~later, F.col("_begin"))).alias("_first"),
                 F.max(F.when(later, F.col("_begin"))).alias("_last")))
    dated = docs.withColumn("_block", F.floor(F.unix_date("dat_trn") / (days + 1)))
    cond = ((F.col("num_rgrpcli") == F.col("_cust")) & (F.col("num_ray") == F.col("_ray"))
            & (F.col("_block") == F.col("_appt_block")))
    joined = left_join_present(dated, appt, cond, ["num_rgrpcli", "num_ray", "_block"])
    quoted = F.col("cod_offori").isNotNull()
    on = F.unix_date("dat_trn")
    matched = F.coalesce(F.col("_first") <= on, F.lit(False)) | F.coalesce(F.col("_last") >= on - days, F.lit(False))
    return (joined.groupBy(*keys)
            .agg(any_flag(quoted).alias(f"top_simulation_{suffix}"),
                 any_flag(quoted & matched).alias(f"top_appointement_{suffix}"),
                 any_flag(matched).alias(f"top_only_appointement_{suffix}")))


def attribute_orders(order_lines: DataFrame, attended: DataFrame,
                     days: int = APPOINTMENT_WINDOW_DAYS) -> DataFrame:
    """Quote and appointment flags per distinct order line (no date filter)."""
    keys = ["num_trn", "num_rgrpcli", "dat_trn", "dat_rtr", "num_ligtrn", "num_ett", "num_art"]
    flags = _attribute(order_lines, attended, keys, "cmd", days)
    return flags.select("num_trn", F.col("num_rgrpcli").alias("num_cli_cmd"), "dat_trn", "dat_rtr",
                        "num_ligtrn", F.col("num_ett").alias("num_ett_cmd"),
                        F.col("num_art").alias("num_art_cmd"), "top_simulation_cmd",
                        "top_appointement_cmd", "top_only_appointement_cmd")


def attribute_sales_slips(slips: DataFrame, attended: DataFrame,
                          days: int = APPOINTMENT_WINDOW_DAYS) -> DataFrame:
    """Quote and appointment flags per distinct sales slip line (no date filter)."""
    keys = ["num_trn", "num_rgrpcli", "dat_trn", "num_ett", "num_art"]
    flags = _attribute(slips, attended, keys, "bve", days)
    return flags.select(F.col("num_trn").alias("num_bve"), F.col("num_rgrpcli").alias("num_cli_bve"),
                        F.col("dat_trn").alias("dat_bve"), F.col("num_ett").alias("num_ett_bve"),
                        F.col("num_art").alias("num_art_bve"), "top_simulation_bve",
                        "top_appointement_bve", "top_only_appointement_bve")


def link_orders(totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Attach order attributes to each summed ticket row.

    Orders match on store, order number, article, next line number and
    customer.  A left join with plain equality: a row matching two order rows
    appears twice and unmatched attributes are null.
    """
    o = orders.select("num_trn", "num_cli_cmd", "dat_trn", "dat_rtr", "num_ligtrn", "num_ett_cmd",
                      "num_art_cmd", "top_simulation_cmd", "top_appointement_cmd")
    cond = ((F.col("num_ett_cmd") == F.col("entity_number"))
            & (F.col("num_trn") == F.col("num_cde"))
            & (F.col("num_art_cmd") == F.col("num_art"))
            & ((F.col("num_ligtrn") + 1) == F.col("num_ligcde"))
            & (F.col("num_cli_cmd") == F.col("client_id")))
    linked = totals.join(o, cond, "left")
    return linked.select(*totals.columns, "num_trn", "dat_trn", "dat_rtr", "top_simulation_cmd",
                         "top_appointement_cmd")


def link_slips(rows: DataFrame, slips: DataFrame) -> DataFrame:
    """Attach sales slip attributes, matched on number, date, store, customer and
    article, in the way of :func:`link_orders`."""
    b = slips.select("num_bve", "num_cli_bve", "dat_bve", "num_ett_bve", "num_art_bve",
                     "top_simulation_bve", "top_appointement_bve")
    cond = ((F.col("num_bve") == F.col("num_bulvte"))
            & (F.col("dat_bve") == F.col("customer_sale_date"))
            & (F.col("num_ett_bve") == F.col("entity_number"))
            & (F.col("num_cli_bve") == F.col("client_id"))
            & (F.col("num_art_bve") == F.col("num_art")))
    linked = rows.join(b, cond, "left")
    return linked.select(*rows.columns, "num_bve", "top_simulation_bve", "top_appointement_bve")


def link_sales_documents(totals: DataFrame, orders: DataFrame, slips: DataFrame) -> DataFrame:
    """Order and sales slip attributes of each summed ticket row."""
    return link_slips(link_orders(totals, orders), slips)


def regroup_tickets(staged: DataFrame, ordered: DataFrame | None = None,
                    days: tuple[dt.date | None, dt.date | None] = (None, None)) -> DataFrame:
    """Move purchases made on an order's order or pickup day into the order's ticket.

    Anchors are staged rows with an order number and revenue >= 0.  A row
    with revenue >= 0 whose customer and store have anchors dated (order day
    or pickup day) on its sale date takes the smallest anchor id (text
    order) and, separately, the smallest anchor sale date.  Every row reads
    the table as it was before: one hop, not a transitive closure.  Rows
    with negative or null revenue stay, so a ticket can split.

    Instead of a correlated lookup per row, anchors are expanded to their two
    days and reduced to one row per (customer, store, day); the rows then
    equi-join that small table.  Row count, other columns and sums are
    unchanged.  ``ordered`` may hold the rows with an order number, where the
    caller has them without computing all of ``staged``.  ``days`` are the first
    and last sale date in ``staged``, if known: several calls with the same
    ``ordered`` and ``days`` then share one table of anchors.
    """
    anchors = ((staged if ordered is None else ordered)
               .where(F.col("num_cde").isNotNull() & (F.col("ca_ttc") >= 0)
                      & F.col("client_id").isNotNull() & F.col("entity_number").isNotNull())
               .select(F.col("client_id").alias("_client"), F.col("entity_number").alias("_store"),
                       "customer_sale_id", "customer_sale_date",
                       F.explode(F.array("dat_trn", "dat_rtr")).alias("_day"))
               .where(date_between("_day", *days))
               .groupBy("_client", "_store", "_day")
               .agg(F.min("customer_sale_id").alias("_new_id"),
                    F.min("customer_sale_date").alias("_new_date")))
    cond = ((F.col("client_id") == F.col("_client")) & (F.col("entity_number") == F.col("_store"))
            & (F.col("customer_sale_date") == F.col("_day")))
    joined = staged.join(anchors, cond & (F.col("ca_ttc") >= 0), "left")
    cols = []
    for c in staged.columns:
        if c == "customer_sale_id":
            cols.append(F.coalesce(F.col("_new_id"), F.col(c)).alias(c))
        elif c == "customer_sale_date":
            cols.append(F.coalesce(F.col("_new_date"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
