"""Monthly sale-type figures kept up to date when till lines arrive late.

A late line changes more than its own ticket: if it pays an order, its
customer's purchases of the order and pickup days move into that ticket, from
whatever months they were in.  All of this stays within one customer and store.
So only the lines of customers in touched tickets are regrouped, once with and
once without the late ones, and the difference is added to the stored figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemix.functions import month_start, ticket_id
from storemix.sources.sinks import staged

CUSTOMER = ["num_ett", "num_rgrpcli"]
GRAIN = ["mois", "num_mag", "type_vente"]
FIGURES = ["nb_tickets", "ca_ttc"]
#: Ticket rows behind a figure, and those with revenue: they tell when a row ends or its revenue is unknown.
COUNTS = ["tickets", "valued"]


def touched_lines(lines: DataFrame, late: DataFrame) -> DataFrame:
    """The till lines that can tell how ``late`` lines change any ticket; ``lines`` include them.

    These are all lines of every customer (in one store) who has a line in a
    ticket of a customer with late lines, and the anonymous lines of these
    tickets.  Keys are joined, so their number is not limited by memory.  They are
    written first, so Spark knows their number: while it is small, no till line moves.
    """
    ticket = ticket_id("dat_vte", "num_tic", "heu_tic", "num_cai", "num_ett", "num_typett", "num_bu").alias("_ticket")
    keyed = lines.select("*", ticket)
    customers = staged(late.select(*CUSTOMER).dropna().distinct(), "late-customers")
    tickets = staged(keyed.join(customers, CUSTOMER, "left_semi").select("_ticket").union(late.select(ticket))
                     .dropna().distinct(), "touched-tickets")
    in_tickets = keyed.join(tickets, "_ticket", "left_semi")
    known = keyed.join(staged(in_tickets.select(*CUSTOMER).dropna().distinct(), "touched-customers"), CUSTOMER, "left_semi")
    return known.unionByName(in_tickets.where("num_rgrpcli is null")).select(*lines.columns)


def monthly_figures(tickets: DataFrame, sign: int = 1) -> DataFrame:
    """Figures and counts per month, store and sale type, to be added up with others.

    ``tickets`` are ``ticket_sale_types`` rows; ``sign`` -1 takes them away.
    """
    times = lambda value: F.sum(value) * F.lit(sign)
    return (tickets.groupBy(month_start("customer_sale_date").alias("mois"), F.col("entity_number").alias("num_mag"), "type_vente")
            .agg(times(F.col("cpt_tic")).cast("long").alias("nb_tickets"),
                 times(F.coalesce("ca_ttc", F.lit(0))).cast("decimal(28,2)").alias("ca_ttc"),
                 times(F.lit(1)).cast("long").alias("tickets"), times(F.col("ca_ttc").isNotNull().cast("int")).cast("long").alias("valued")))


def add_figures(*parts: DataFrame) -> DataFrame:
    """The sum of several :func:`monthly_figures`; rows without any ticket left end."""
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return (every.groupBy(*GRAIN).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in every.dtypes if c not in GRAIN])
            .where("tickets > 0").select(*parts[0].columns))


def shown(figures: DataFrame) -> DataFrame:
    """Figures as published: revenue is null where no ticket has any."""
    return figures.select(*GRAIN, "nb_tickets", F.when(F.col("valued") > 0, F.col("ca_ttc")).alias("ca_ttc"))


def changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months (column mois) in which any published row was added, dropped or changed."""
    same: Column = F.count(F.lit(1)) == 2
    both = before.select("*", F.lit(0).alias("_side")).unionByName(after.select("*", F.lit(1).alias("_side")))
    return both.groupBy(*GRAIN, *FIGURES).agg(same.alias("_same")).where("not _same").select("mois").distinct()
