"""Closing report per till and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemix.functions.expressions import clock_label, clock_parts

TILL_DAY = ["num_ett", "dat_vte", "num_cai"]
TICKET = [*TILL_DAY, "num_tic", "heu_tic"]


def till_tickets(ticket_lines: DataFrame) -> DataFrame:
    """Revenue per ticket of the main business unit; a missing till number is a till of its own.

    Tickets whose lines arrive apart have a row per delivery, to be summed by :func:`till_day_closings`.
    """
    return (ticket_lines.where((F.col("num_bu") == 1) & (F.col("num_typett") == 1))
            .groupBy(*TICKET).agg(F.sum("mnt_ttcdevbu").cast("decimal(28,2)").alias("ca_ttc")))


def till_day_closings(tickets: DataFrame) -> DataFrame:
    """Tickets, refunds, revenue, first and last time and longest pause of each till and day.

    Tickets without a valid time count, but have no part in the times.  All
    three are null where no ticket has one.
    """
    whole = tickets.groupBy(*TICKET).agg(F.sum("ca_ttc").alias("ca_ttc"))
    label = clock_label(clock_parts("heu_tic")[0])
    timed = whole.withColumn("_time", label).withColumn("_second", F.unix_timestamp(F.concat(F.lit("1970-01-01 "), "_time")))
    before = F.lag("_second").over(Window.partitionBy(*TILL_DAY).orderBy("_second"))
    return (timed.withColumn("_pause", F.col("_second") - before).groupBy(*TILL_DAY)
            .agg(F.count(F.lit(1)).alias("nb_tickets"), F.count_if(F.col("ca_ttc") < 0).alias("nb_retours"),
                 F.sum("ca_ttc").cast("decimal(28,2)").alias("ca_ttc"), F.min("_time").alias("heure_debut"),
                 F.max("_time").alias("heure_fin"), F.max("_pause").alias("_longest"))
            .select(*TILL_DAY, "nb_tickets", "nb_retours", "ca_ttc", "heure_debut", "heure_fin",
                    F.when(F.col("heure_debut").isNotNull(), F.coalesce("_longest", F.lit(0))).cast("long").alias("pause_max")))
