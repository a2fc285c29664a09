"""Basket associations: which product types are bought together, when and where.

A basket is the set of rows sharing a ticket id.  Items are summed per
ticket and product type first (``basket_items``); pairs are then built only
from those per-type rows, so a ticket with k types yields at most k(k-1)
directed pairs however many lines it has.  Rows without a ticket id never
pair.

Pair plan: items are reduced to one row per (ticket, type labels) carrying
their row count and sums, hash-partitioned by ticket once; the self-join on
ticket and the per-ticket de-duplication reuse that partitioning, and only
the partially aggregated pair counts shuffle again.  Consequent revenue is
counted once per antecedent row of the ticket, which the row count carries
exactly (``n_a * sum_b``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemix.functions import month_start

DEPT = ("product_department_number", "product_department_label")
SUB = ("product_sub_department_number", "product_sub_department_label")
TYPE = ("product_type_number", "product_type_label")
TYPE_GRAIN = (*DEPT, *SUB, *TYPE)
TYPE_NUMBERS = ("product_department_number", "product_sub_department_number",
                "product_type_number")
SUB_NUMBERS = ("product_department_number", "product_sub_department_number")

# Output names of the antecedent (principal) and consequent (associe) columns.
_OUT = {"product_department_number": "num_rayon", "product_department_label": "rayon",
        "product_sub_department_number": "num_srayon",
        "product_sub_department_label": "srayon",
        "product_type_number": "num_type", "product_type_label": "type"}


def out_name(col: str, side: str) -> str:
    """Report column name of an item column on side ``principal`` or ``associe``."""
    return f"{_OUT[col]}_{side}"


BASKET_KEYS = ("customer_sale_date", "entity_number", "client_id", "customer_sale_id",
               *TYPE_GRAIN)


def basket_items(labelled_lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per date, store, customer, ticket and product type (with labels).

    ``labelled_lines`` are keyed lines with the display labels attached.
    Nulls group as equal values; a ticket whose lines carry two customer ids
    gives two rows per type.  ``also`` names further amounts to sum.
    """
    return (labelled_lines.groupBy(*BASKET_KEYS)
            .agg(*[F.sum(c).alias(c) for c in ("ca_ttc", "marge", "ca_ht", "qte", *also)]))


def item_support(items: DataFrame, by: str | None = None,
                 level: Sequence[str] = TYPE_NUMBERS) -> DataFrame:
    """Distinct tickets, revenue and quantity per item ``level``.

    ``by`` is ``None`` (whole period), ``"month"``, ``"store"`` or
    ``"store and month"``; the group columns ``mois`` and ``entity_number`` are null when not chosen.  Types
    without a label still count.
    """
    mois = month_start(F.col("customer_sale_date")) if by and "month" in by else F.lit(None).cast("date")
    store = F.col("entity_number") if by and "store" in by else F.lit(None).cast("bigint")
    return (items.select(mois.alias("mois"), store.alias("entity_number"), *level,
                         "customer_sale_id", "ca_ttc", "qte")
            .groupBy("mois", "entity_number", *level)
            .agg(F.count_distinct("customer_sale_id").alias("nb_tickets_p"),
                 F.sum("ca_ttc").cast("decimal(28,2)").alias("ca_ttc"),
                 F.sum("qte").cast("decimal(28,2)").alias("qte")))


def _with_thresholds(support: DataFrame, thresholds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Keep support rows at or above their group's threshold.

    With no group the single threshold is a scalar subquery, which Spark
    evaluates once and inlines; per group it is an equi-join on the group
    columns against one small row per group.
    """
    if not group:
        value = thresholds.select("threshold").scalar()
        return (support.where(F.col("nb_tickets_p") >= value)
                .select(*support.columns, value.alias("threshold")))
    t = thresholds.select(*[F.col(g).alias(f"_t_{g}") for g in group], "threshold")
    cond = F.lit(True)
    for g in group:
        cond = cond & (F.col(g) == F.col(f"_t_{g}"))
    return (support.join(t, cond, "inner")
            .where(F.col("nb_tickets_p") >= F.col("threshold"))
            .select(*support.columns, "threshold"))


def frequent_items(support: DataFrame, q: float, group: Sequence[str] = ()) -> DataFrame:
    """Support rows at or above the exact percentile ``q`` of their group.

    ``group`` is ``()`` for the whole period, ``("mois",)`` per month or
    ``("entity_number",)`` per store.  ``percentile`` interpolates linearly
    between the two nearest ranks; the support table has one row per item
    and group, so each group's values are few.
    """
    thresholds = (support.groupBy(*group)
                  .agg(F.percentile(F.col("nb_tickets_p").cast("double"), F.lit(q))
                       .alias("threshold")))
    return _with_thresholds(support, thresholds, group)


def frequent_items_approx(support: DataFrame, q: float, group: Sequence[str] = (),
                          rank_error: float = 0.01) -> DataFrame:
    """As :func:`frequent_items` for very many items per group.

    Items are first counted per group and support value, so the percentile
    reads each value once however many items have it.  The threshold's rank is
    exact, which keeps it within any ``rank_error``.
    """
    counted = support.groupBy(*group, "nb_tickets_p").agg(F.count(F.lit(1)).alias("items"))
    thresholds = (counted.groupBy(*group)
                  .agg(F.percentile(F.col("nb_tickets_p").cast("double"), F.lit(q), F.col("items"))
                       .alias("threshold")))
    return _with_thresholds(support, thresholds, group)


def _reduced_items(items: DataFrame, extra_keys: Sequence[str]) -> DataFrame:
    """One row per ticket and type-grain labels, partitioned by ticket."""
    return (items.where(F.col("customer_sale_id").isNotNull()
                        & F.col("product_type_label").isNotNull())
            .select("customer_sale_id", *extra_keys, *TYPE_GRAIN, "ca_ttc", "marge")
            .repartition("customer_sale_id")
            .groupBy("customer_sale_id", *extra_keys, *TYPE_GRAIN)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("ca_ttc").alias("ca_ttc"),
                 F.sum("marge").alias("marge")))


def pair_counts(items: DataFrame, antecedent: Sequence[str] = TYPE_GRAIN,
                consequent: Sequence[str] = TYPE_GRAIN, by: Sequence[str] = (),
                different: Sequence[str] = ()) -> DataFrame:
    """Directed pairs of items bought in one ticket.

    Rows a and b of one ticket pair when their type labels are both present
    and differ, and also differ in each column of ``different``.  Output: one
    row per ``by`` keys, antecedent columns (``*_principal``) and consequent
    columns (``*_associe``) with ``nb_combinaisons`` (distinct tickets),
    ``ca_ttc_associe`` and ``marge_associe`` (b's sums over every joined row
    pair).  ``by`` may hold ``mois`` (the ticket's month) and
    ``entity_number``.
    """
    extra = [c for c in by if c != "mois"]
    if "mois" in by:
        items = items.withColumn("mois", month_start(F.col("customer_sale_date")))
        extra = ["mois", *extra]
    reduced = _reduced_items(items, extra)
    a = reduced.select(F.col("customer_sale_id").alias("a_ticket"),
                       *[F.col(c).alias(f"a_{c}") for c in [*extra, *TYPE_GRAIN, "n"]])
    b = reduced.select(F.col("customer_sale_id").alias("b_ticket"),
                       *[F.col(c).alias(f"b_{c}") for c in [*TYPE_GRAIN, "ca_ttc", "marge"]])
    cond = ((F.col("a_ticket") == F.col("b_ticket"))
            & (F.col("a_product_type_label") != F.col("b_product_type_label")))
    for c in different:
        cond = cond & (F.col(f"a_{c}") != F.col(f"b_{c}"))
    pairs = a.join(b, cond, "inner")
    keys = ([F.col(f"a_{c}").alias(c) for c in extra]
            + [F.col(f"a_{c}").alias(out_name(c, "principal")) for c in antecedent]
            + [F.col(f"b_{c}").alias(out_name(c, "associe")) for c in consequent])
    key_names = [*extra, *[out_name(c, "principal") for c in antecedent],
                 *[out_name(c, "associe") for c in consequent]]
    revenue = (F.col("a_n") * F.col("b_ca_ttc"), F.col("a_n") * F.col("b_marge"))
    if set(TYPE_GRAIN) <= set(antecedent) and set(TYPE_GRAIN) <= set(consequent):
        # A ticket holds each type once, so every row is a pair of its own.
        return pairs.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("nb_combinaisons"),
            F.sum(revenue[0]).cast("decimal(28,2)").alias("ca_ttc_associe"),
            F.sum(revenue[1]).cast("decimal(28,2)").alias("marge_associe"))
    per_ticket = (pairs.groupBy(F.col("a_ticket"), *keys)
                  .agg(F.sum(revenue[0]).alias("ca_ttc_associe"),
                       F.sum(revenue[1]).alias("marge_associe")))
    return (per_ticket.groupBy(*key_names)
            .agg(F.count(F.lit(1)).alias("nb_combinaisons"),
                 F.sum("ca_ttc_associe").cast("decimal(28,2)").alias("ca_ttc_associe"),
                 F.sum("marge_associe").cast("decimal(28,2)").alias("marge_associe")))


def item_pairs(items: DataFrame) -> DataFrame:
    """Type-to-type pairs over the whole period (both directions)."""
    return pair_counts(items)


def _consequent_order(consequent: Sequence[str]) -> list[Column]:
    nums = [out_name(c, "associe") for c in consequent if c.endswith("_number")]
    labels = [out_name(c, "associe") for c in consequent if c.endswith("_label")]
    return [F.col(c).asc_nulls_last() for c in [*nums, *labels]]


def _top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
           tie_break: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order, *tie_break)
    return df.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)


def _principal_numbers(level: Sequence[str]) -> list[str]:
    return [out_name(c, "principal") for c in level]


def top_associations(items: DataFrame, k: int = 10, min_quantile: float | None = None) -> DataFrame:
    """For each type, the ``k`` types most often bought in the same ticket.

    Adds the antecedent's whole-period support, revenue and quantity.  With
    ``min_quantile`` only antecedents whose support reaches that percentile
    of all types are kept.  Ties rank consequent numbers then labels
    ascending, nulls last.
    """
    support = item_support(items)
    if min_quantile is not None:
        support = frequent_items(support, min_quantile).drop("threshold")
    s = support.select(*[F.col(c).alias(out_name(c, "principal")) for c in TYPE_NUMBERS],
                       F.col("nb_tickets_p").alias("nb_tickets_principal"),
                       F.col("ca_ttc").alias("ca_ttc_principal"),
                       F.col("qte").alias("qte_principal"))
    how = "left" if min_quantile is None else "inner"
    pairs = pair_counts(items).join(s, _principal_numbers(TYPE_NUMBERS), how)
    ranked = _top_k(pairs, _principal_numbers(TYPE_NUMBERS), [F.col("nb_combinaisons").desc()], k,
                    [*_consequent_order(TYPE_GRAIN),
                     *[F.col(out_name(c, "principal")).asc_nulls_last() for c in TYPE_GRAIN]])
    return ranked.select(*[out_name(c, "principal") for c in TYPE_GRAIN],
                         *[out_name(c, "associe") for c in TYPE_GRAIN],
                         "nb_combinaisons", "ca_ttc_associe", "marge_associe",
                         "nb_tickets_principal", "ca_ttc_principal", "qte_principal", "rn")


def monthly_associations(items: DataFrame, k: int = 5, q: float = 0.5) -> DataFrame:
    """Per month and frequent type, the ``k`` types most often bought with it.

    Antecedents must reach the percentile ``q`` of the whole-period support;
    each month's pairs then carry that month's antecedent support.
    """
    yearly = frequent_items(item_support(items), q).select(*TYPE_NUMBERS)
    monthly = (item_support(items, by="month").join(yearly, list(TYPE_NUMBERS), "left_semi")
               .select("mois", *[F.col(c).alias(out_name(c, "principal")) for c in TYPE_NUMBERS],
                       F.col("nb_tickets_p").alias("nb_tickets_principal"),
                       F.col("ca_ttc").alias("ca_ttc_principal"),
                       F.col("qte").alias("qte_principal")))
    pairs = pair_counts(items, by=["mois"]).join(
        monthly, ["mois", *_principal_numbers(TYPE_NUMBERS)], "inner")
    ranked = _top_k(pairs, ["mois", *_principal_numbers(TYPE_NUMBERS)],
                    [F.col("nb_combinaisons").desc()], k,
                    [*_consequent_order(TYPE_GRAIN),
                     *[F.col(out_name(c, "principal")).asc_nulls_last() for c in TYPE_GRAIN]])
    return ranked.select("mois", *[out_name(c, "principal") for c in TYPE_GRAIN],
                         *[out_name(c, "associe") for c in TYPE_GRAIN],
                         "nb_combinaisons", "nb_tickets_principal", "ca_ttc_principal",
                         "qte_principal", "rn")


def _store_pairs(items: DataFrame, antecedent: Sequence[str], consequent: Sequence[str],
                 support_level: Sequence[str], q: float, different: Sequence[str],
                 monthly: bool = False) -> DataFrame:
    """Per-store pairs whose antecedent reaches the store's percentile ``q``,
    with the antecedent's store support and the association rate; with
    ``monthly``, all of these within each month."""
    group = ["mois", "entity_number"] if monthly else ["entity_number"]
    support = frequent_items(item_support(items, by="store and month" if monthly else "store", level=support_level),
                             q, group=group)
    s = support.select(*group,
                       *[F.col(c).alias(out_name(c, "principal")) for c in support_level],
                       F.col("nb_tickets_p").alias("nb_tickets_principal"),
                       F.col("ca_ttc").alias("ca_ttc_principal"),
                       F.col("qte").alias("qte_principal"))
    pairs = pair_counts(items, antecedent, consequent, by=group, different=different)
    joined = pairs.join(s, [*group, *_principal_numbers(support_level)], "inner")
    return joined.withColumn(
        "taux_asso", F.try_divide(F.col("nb_combinaisons").cast("double"),
                                  F.col("nb_tickets_principal").cast("double")))


def _ranked_rates(items: DataFrame, q: float, monthly: bool) -> DataFrame:
    """Association rate of each store's pairs, with the store's rank among all stores.

    A pair is ranked by its six type numbers, so the rows of a type with two
    labels are ranked together.  Ties go to the lower store number, then to
    the labels in order, nulls last.
    """
    group = ["mois", "entity_number"] if monthly else ["entity_number"]
    rated = _store_pairs(items, TYPE_GRAIN, TYPE_GRAIN, TYPE_NUMBERS, q, (), monthly=monthly)
    pair = [out_name(c, side) for side in ("principal", "associe") for c in TYPE_GRAIN]
    ties = ["entity_number", *[F.col(c).asc_nulls_last() for c in pair if not c.startswith("num_")]]
    ranked = Window.partitionBy(*group[:-1], *[c for c in pair if c.startswith("num_")])
    return rated.select(*group, *pair, "nb_combinaisons",
                        F.col("nb_tickets_principal").alias("nb_tickets_p"), "taux_asso",
                        F.row_number().over(ranked.orderBy(F.col("taux_asso").desc(), *ties)).alias("rn_max"),
                        F.row_number().over(ranked.orderBy(F.col("taux_asso").asc(), *ties)).alias("rn_min"))


def store_association_rates(items: DataFrame, q: float = 0.2) -> DataFrame:
    """Per store and type pair: rate and the store's rank from best and worst.

    ``taux_asso`` = pair tickets / antecedent tickets in the store, for
    antecedents at or above the store's percentile ``q``.
    """
    return _ranked_rates(items, q, monthly=False)


def monthly_store_association_rates(items: DataFrame, q: float = 0.2) -> DataFrame:
    """The rates and ranks of :func:`store_association_rates` within each month.

    Support, percentile and pairs are those of one store and month.
    """
    return _ranked_rates(items, q, monthly=True)


def association_spread(items: DataFrame, antecedent: Sequence[str],
                       consequent: Sequence[str], support_level: Sequence[str],
                       different: Sequence[str] = (), k: int = 10, q: float = 0.2) -> DataFrame:
    """Associations summed over stores with the best and worst store rate.

    Only stores where the pair occurred and the antecedent reached the
    store's percentile ``q`` contribute.  The best (worst) store is the one
    with the highest (lowest) rate, the lower store number on ties; both are
    found with one aggregation over (rate, store) structs instead of a
    ranking window.  The ``k`` pairs with most tickets are kept per
    antecedent.
    """
    rated = _store_pairs(items, antecedent, consequent, support_level, q, different)
    pair_key = ([out_name(c, "principal") for c in antecedent]
                + [out_name(c, "associe") for c in consequent])
    best = F.max(F.struct(F.col("taux_asso").alias("t"), (-F.col("entity_number")).alias("s")))
    worst = F.min(F.struct(F.col("taux_asso").alias("t"), F.col("entity_number").alias("s")))
    summed = (rated.groupBy(*pair_key)
              .agg(F.sum("nb_combinaisons").alias("nb_combinaisons"),
                   F.sum("ca_ttc_associe").alias("ca_ttc_associe"),
                   F.sum("marge_associe").alias("marge_associe"),
                   F.sum("nb_tickets_principal").alias("nb_tickets_principal"),
                   F.sum("ca_ttc_principal").alias("ca_ttc_principal"),
                   F.sum("qte_principal").alias("qte_principal"),
                   best.alias("_best"), worst.alias("_worst"))
              .select(*pair_key, "nb_combinaisons", "ca_ttc_associe", "marge_associe",
                      "nb_tickets_principal", "ca_ttc_principal", "qte_principal",
                      F.col("_best.t").alias("taux_asso_max"),
                      (-F.col("_best.s")).alias("num_mag_taux_asso_max"),
                      F.col("_worst.t").alias("taux_asso_min"),
                      F.col("_worst.s").alias("num_mag_taux_asso_min")))
    partition = [out_name(c, "principal") for c in antecedent if c.endswith("_number")]
    return _top_k(summed, partition, [F.col("nb_combinaisons").desc()], k,
                  [*_consequent_order(consequent),
                   *[F.col(out_name(c, "principal")).asc_nulls_last() for c in antecedent]])


def type_association_spread(items: DataFrame, k: int = 10, q: float = 0.2) -> DataFrame:
    """Type to type, with best and worst store rates."""
    return association_spread(items, TYPE_GRAIN, TYPE_GRAIN, TYPE_NUMBERS, k=k, q=q)


def subdepartment_type_spread(items: DataFrame, k: int = 10, q: float = 0.2) -> DataFrame:
    """Sub-department to type; the two sides must differ in sub-department number."""
    return association_spread(items, (*DEPT, *SUB), TYPE_GRAIN, SUB_NUMBERS,
                              different=("product_sub_department_number",), k=k, q=q)


def subdepartment_spread(items: DataFrame, k: int = 10, q: float = 0.2) -> DataFrame:
    """Sub-department to sub-department; the sides must differ in sub-department label."""
    return association_spread(items, (*DEPT, *SUB), (*DEPT, *SUB), SUB_NUMBERS,
                              different=("product_sub_department_label",), k=k, q=q)
