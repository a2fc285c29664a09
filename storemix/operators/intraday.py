"""Intraday KPIs: net tickets, revenue and quantity per store and quarter hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemix.config import IntradayParams
from storemix.functions import quarter_label, signed_count
from storemix.functions.expressions import clock_label, clock_parts

# Type of summed money and quantities: wide enough for any total of a day.
MONEY = "decimal(28,2)"


def with_clock(keyed_lines: DataFrame, heu_col: str = "heu_tic") -> DataFrame:
    """Add ``clock`` (six HHMMSS characters), ``heure_ticket``, ``hour`` and ``minute``."""
    text, hour, minute = clock_parts(F.col(heu_col))
    return (keyed_lines.withColumn("clock", text)
            .withColumn("heure_ticket", clock_label(F.col("clock")))
            .withColumn("hour", hour)
            .withColumn("minute", minute))


def timed_tickets(keyed_lines: DataFrame, params: IntradayParams = IntradayParams(),
                  split_null_ids_by_clock: bool = False) -> DataFrame:
    """One row per ticket in the chosen stores and hours.

    ``keyed_lines`` are scoped, keyed till lines that still carry ``heu_tic``.
    The hour filter is inclusive (``9:59`` stays).  The ticket is signed by
    its own revenue sum.  With ``split_null_ids_by_clock`` lines without an id
    are also told apart by their full clock value.
    """
    clocked = with_clock(keyed_lines.where(F.col("entity_number").isin(list(params.stores))))
    clocked = clocked.where(F.col("hour").between(params.first_hour, params.last_hour))
    keys = ["entity_number", "customer_sale_date", "customer_sale_id", "heure_ticket",
            "hour", "minute"]
    if split_null_ids_by_clock:
        keys.append("clock")
    return (clocked.groupBy(*keys)
            .agg(F.sum("ca_ttc").alias("ca_ttc"), F.sum("qte").alias("qte"))
            .select("entity_number", "customer_sale_date", "customer_sale_id", "heure_ticket",
                    "hour", "minute", signed_count("ca_ttc").alias("cpt_tic"),
                    "ca_ttc", "qte"))


def quarter_hour_kpis(timed: DataFrame, minutes: int = 15) -> DataFrame:
    """Net tickets, revenue and quantity per store, day and quarter hour.

    Labels are ``H:MM`` with an unpadded hour; a minute above 59 gives a null
    label.  Empty quarter hours produce no row.
    """
    return (timed
            .withColumn("heure_ticket", quarter_label(F.col("hour"), F.col("minute"), minutes))
            .groupBy("entity_number", "customer_sale_date", "heure_ticket")
            .agg(F.sum("cpt_tic").cast("bigint").alias("nb_tickets"),
                 F.sum("ca_ttc").cast(MONEY).alias("ca_ttc"),
                 F.sum("qte").cast(MONEY).alias("qte")))
