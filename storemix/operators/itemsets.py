"""Sets of product types that many tickets hold together.

Pairs tell which two types sell together; bundles and shelves need larger
sets.  The frequent sets of any size are mined with Spark's distributed prefix
trees (``pyspark.ml.fpm.FPGrowth``): each task grows the sets that end in its
own share of the types, so no pass over candidate sets is needed.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemix.operators.baskets import TYPE_NUMBERS
from storemix.sources.sinks import staged


def ticket_types(items: DataFrame) -> DataFrame:
    """Rows (customer_sale_id, types): the distinct product types of each ticket.

    A type is written as its department, sub-department and type number joined
    by ``-``.  Rows without a ticket id are left out.
    """
    named = F.concat_ws("-", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in TYPE_NUMBERS])
    return (items.where("customer_sale_id is not null")
            .groupBy("customer_sale_id").agg(F.collect_set(named).alias("types")))


def frequent_type_sets(items: DataFrame, share: Fraction = Fraction(1, 200)) -> DataFrame:
    """All sets of two or more types that at least ``share`` of the tickets hold.

    ``support`` is the set's share of all tickets.  ``lift`` divides it by the
    share expected if the types were bought independently.  Sets of any size
    are found, also those inside a larger one.
    """
    baskets = staged(ticket_types(items), "ticket-types")
    tickets = baskets.count()
    least = max(1, math.ceil(share * tickets))
    # Half a ticket less keeps the rounding of the fraction away from the whole number.
    found = FPGrowth(itemsCol="types", minSupport=(least - 0.5) / max(1, tickets)).fit(baskets).freqItemsets
    sets = staged(found.select(F.array_sort("items").alias("types"), F.col("freq").alias("nb_tickets")), "type-sets")

    # Every member of a frequent set is frequent by itself.  There are few such types: at most the
    # number of types on an average ticket divided by the share.
    single = sets.where(F.size("types") == 1).select(F.col("types")[0].alias("_type"), F.col("nb_tickets").alias("_n"))
    shares = single.agg(F.map_from_entries(F.collect_list(F.struct("_type", F.col("_n") / F.lit(tickets))))).scalar()
    expected = F.aggregate("types", F.lit(1.0), lambda product, kind: product * F.element_at(F.col("_shares"), kind))
    support = F.col("nb_tickets") / F.lit(tickets)
    return (sets.where(F.size("types") > 1).withColumn("_shares", shares)
            .select(F.array_join("types", " + ").alias("types"), F.size("types").alias("nb_types"), "nb_tickets",
                    support.alias("support"), (support / expected).alias("lift")))
