"""Distinct customers of any span of months, from one small summary per store and day.

Distinct counts do not add up: who comes in two months counts once.  A
HyperLogLog sketch does, as two of them merge into the sketch of both, so any
question is answered from the stored sketches without the till lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemix.functions import month_start
from storemix.sources.sinks import staged
from storemix.sources.tables import date_between

#: 2^14 registers: a standard error of 0.8 %, so 5 % is six times as far.
REGISTERS = 14


def store_day_summaries(ticket_lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows (num_ett, dat_vte, clients): a sketch of the known customers of a store and day."""
    return (ticket_lines.where((F.col("num_bu") == 1) & (F.col("num_typett") == 1) & date_between("dat_vte", start, end)
                               & F.col("num_rgrpcli").isNotNull())
            .groupBy("num_ett", "dat_vte").agg(F.hll_sketch_agg("num_rgrpcli", REGISTERS).alias("clients")))


def customers_of_any_period(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Estimated customers per store, and of all stores (null), for every span of whole months.

    ``debut`` is the first day of a month from ``start`` on, ``fin`` the last
    day of the same or a later month up to ``end``.  Spans without a customer
    are left out.  For each first month the later ones are merged one by one,
    so a span costs a single merge.
    """
    monthly = staged(summaries.groupBy("num_ett", month_start("dat_vte").alias("mois"))
                     .agg(F.hll_union_agg("clients").alias("clients")), "customer-months")
    chain = monthly.groupBy("mois").agg(F.hll_union_agg("clients").alias("clients")).withColumn("num_ett", F.lit(None).cast("long"))
    # A row per store, first month and month since, also for months without a customer.
    months = F.sequence(F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month"), F.expr("interval 1 month"))
    both = monthly.unionByName(chain)
    grid = (both.select("num_ett").distinct().withColumn("debut", F.explode(months))
            .withColumn("mois", F.explode(F.filter(months, lambda m: m >= F.col("debut")))))
    same = grid["num_ett"].eqNullSafe(both["num_ett"]) & (grid["mois"] == both["mois"])
    so_far = F.hll_union_agg("clients").over(Window.partitionBy("num_ett", "debut").orderBy("mois"))
    any_yet = F.count("clients").over(Window.partitionBy("num_ett", "debut").orderBy("mois")) > 0
    return (grid.join(both, same, "left").select(grid["num_ett"], "debut", grid["mois"], "clients")
            .select("debut", F.last_day("mois").alias("fin"), "num_ett", F.hll_sketch_estimate(so_far).cast("double").alias("nb_clients"),
                    any_yet.alias("_any"))
            .where("_any").drop("_any"))
