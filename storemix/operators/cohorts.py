"""Retention: how many customers first seen in a month and store come back, and what they spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemix.functions import month_start
from storemix.sources.sinks import staged

COHORT = ["cohorte", "num_mag"]


def customer_months(keyed: DataFrame) -> DataFrame:
    """Purchases of each customer and month, with the customer's cohort.

    A purchase is a ticket's lines of one customer with revenue of 0 or more.
    The cohort is the month of the customer's first purchase, and the lowest
    store number of that day.  A customer has one row per month, so finding
    the first one never sorts the purchases of a whole customer.
    """
    purchases = (keyed.where("customer_sale_id is not null and client_id is not null")
                 .groupBy("customer_sale_id", "client_id", "customer_sale_date", "entity_number")
                 .agg(F.sum("ca_ttc").alias("ca_ttc")).where("ca_ttc >= 0"))
    monthly = (purchases.groupBy("client_id", month_start("customer_sale_date").alias("mois"))
               .agg(F.count(F.lit(1)).alias("nb_tickets"), F.sum("ca_ttc").alias("ca_ttc"),
                    F.min(F.struct("customer_sale_date", "entity_number")).alias("_first")))
    first = F.min("_first").over(Window.partitionBy("client_id"))
    return (monthly.withColumn("_first", first)
            .select("client_id", "mois", "nb_tickets", "ca_ttc", month_start("_first.customer_sale_date").alias("cohorte"),
                    F.col("_first.entity_number").alias("num_mag")))


def customer_retention_cohorts(keyed: DataFrame) -> DataFrame:
    """One row per cohort, store and month since, up to the last month with any purchase.

    ``rang`` 0 is the cohort's own month.  Purchases in any store count.
    Months in which nobody came back have zeros.
    """
    rank = lambda later: F.months_between(later, "cohorte").cast("int")
    active = (customer_months(keyed).groupBy(*COHORT, rank("mois").alias("rang"))
              .agg(F.count(F.lit(1)).alias("nb_actifs"), F.sum("nb_tickets").alias("nb_tickets"),
                   F.sum("ca_ttc").alias("ca_ttc")))
    # There are at most as many rows as stores and pairs of months.
    active = staged(active, "cohort-months")
    last = active.agg(F.max(F.expr("add_months(cohorte, rang)"))).scalar()
    grid = (active.where("rang = 0")
            .select(*COHORT, F.col("nb_actifs").alias("nb_clients"), F.explode(F.sequence(F.lit(0), rank(last))).alias("rang")))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return (grid.join(active, [*COHORT, "rang"], "left")
            .select(*COHORT, "rang", "nb_clients", zero("nb_actifs").alias("nb_actifs"), zero("nb_tickets").alias("nb_tickets"),
                    zero("ca_ttc").cast("decimal(28,2)").alias("ca_ttc"),
                    (zero("nb_actifs") / F.col("nb_clients")).alias("taux_retention")))
