"""What customers buy next: for each product type, the types that its buyers buy on a later day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemix.operators.baskets import TYPE_NUMBERS, out_name

#: Days of the blocks in which purchases are matched.
BLOCK_DAYS = 60


def type_days(items: DataFrame) -> DataFrame:
    """Distinct (client, kind, day): the days on which a known customer bought a product type."""
    return (items.where("client_id is not null and qte > 0")
            .select(F.col("client_id").alias("client"), F.struct(*TYPE_NUMBERS).alias("kind"),
                    F.unix_date("customer_sale_date").alias("day")).distinct())


def followed_types(bought: DataFrame, days: int) -> DataFrame:
    """Rows (client, first, then, gap): the fewest days from a purchase of ``first`` to a later one of ``then``.

    A purchase of ``first`` only counts until the next one, so any later purchase
    meets it once per type, however often the customer comes.  Both sides are
    matched within blocks of days: a block of one customer is all that has to
    stand together.
    """
    onward = F.lead("day").over(Window.partitionBy("client", "kind").orderBy("day"))
    block = lambda day: F.floor(day / BLOCK_DAYS)
    spans = (bought.select("client", F.col("kind").alias("first"), F.col("day").alias("begin"),
                           F.least(onward, F.col("day") + days).alias("end"))
             .withColumn("block", F.explode(F.sequence(block(F.col("begin") + 1), block(F.col("end"))))))
    later = bought.select("client", F.col("kind").alias("then"), "day", block(F.col("day")).alias("block"))
    return (spans.join(later, ["client", "block"])
            .where((F.col("day") > F.col("begin")) & (F.col("day") <= F.col("end")) & (F.col("first") != F.col("then")))
            .groupBy("client", "first", "then").agg(F.min(F.col("day") - F.col("begin")).alias("gap")))


def next_type_purchases(items: DataFrame, days: int = 180, k: int = 10) -> DataFrame:
    """For each type, the ``k`` types that most of its buyers buy 1 to ``days`` days later.

    ``delai_median`` is the median over these customers of their fewest days
    between the two.  Ties go to the lower type numbers.
    """
    bought = type_days(items)
    buyers = bought.groupBy(F.col("kind").alias("first")).agg(F.count_distinct("client").alias("nb_clients_principal"))
    pairs = (followed_types(bought, days).groupBy("first", "then")
             .agg(F.count(F.lit(1)).alias("nb_clients"), F.median("gap").alias("delai_median")))
    best = F.row_number().over(Window.partitionBy("first").orderBy(F.col("nb_clients").desc(), "then"))
    numbers: Sequence = [F.col(f"{side}.{c}").alias(out_name(c, name))
                         for side, name in (("first", "principal"), ("then", "associe")) for c in TYPE_NUMBERS]
    return (pairs.withColumn("rn", best).where(F.col("rn") <= k).join(buyers, "first")
            .select(*numbers, "nb_clients_principal", "nb_clients",
                    (F.col("nb_clients") / F.col("nb_clients_principal")).alias("taux_suite"), "delai_median", "rn"))
