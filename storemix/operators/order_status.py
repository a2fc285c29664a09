"""Follow-up of customer orders: which lines were paid at the till, since when and for how much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAID, PARTLY_PAID, OPEN = "payée", "partielle", "ouverte"
#: Columns that tie a till line to an order line: paying store, order, line, article and customer.
LINE = ["num_ett_tic", "num_trn", "num_ligtrn", "num_art", "num_rgrpcli"]


def customer_order_status(order_lines: DataFrame, ticket_lines: DataFrame) -> DataFrame:
    """One row per order of a known customer, with its paid lines, revenue and status.

    Repeated order lines count once, repeated till lines all count.  A line is
    paid while its till lines add up to more than 0, so a refund opens it
    again.  Both tables shrink to one row per order line before they meet.
    """
    lines = (order_lines.where("num_rgrpcli is not null").groupBy(*LINE)
             .agg(F.min("dat_trn").alias("dat_trn"), F.max("dat_rtr").alias("dat_rtr")))
    till = (ticket_lines.select(F.col("num_ett").alias("num_ett_tic"), F.col("num_cde").alias("num_trn"),
                                (F.col("num_ligcde") - 1).alias("num_ligtrn"), "num_art", "num_rgrpcli", "mnt_ttcdevbu", "dat_vte")
            .dropna(subset=LINE).groupBy(*LINE).agg(F.sum("mnt_ttcdevbu").alias("paid"), F.min("dat_vte").alias("dat_vte")))
    orders = (lines.join(till, LINE, "left").groupBy("num_trn", "num_rgrpcli")
              .agg(F.min("dat_trn").alias("dat_trn"), F.max("dat_rtr").alias("dat_rtr"), F.count(F.lit(1)).alias("nb_lignes"),
                   F.count_if(F.col("paid") > 0).alias("nb_payees"),
                   F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("ca_ttc"), F.min("dat_vte").alias("dat_encaissement")))
    status = (F.when(F.col("nb_payees") == F.col("nb_lignes"), PAID).when(F.col("nb_payees") == 0, OPEN).otherwise(PARTLY_PAID))
    return orders.withColumn("statut", status)
