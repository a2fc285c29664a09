"""Basket association jobs over one year of tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.config import SALE_TRANSACTION_TYPES, AssociationParams, LineScope, association_scope
from storemix.operators import baskets as ops
from storemix.operators import itemsets
from storemix.operators.tickets import attach_discounts, eligible_lines, identify_tickets
from storemix.plans.inputs import display_labels
from storemix.sources.sinks import cut_lineage
from storemix.sources.tables import read_table

LABELS = ("product_department_label", "product_sub_department_label", "product_type_label")


def _labelled_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels shaped as a hierarchy for :func:`eligible_lines`."""
    return display_labels(spark, data_dir).select(
        F.col("product_id").alias("num_art"),
        F.col("product_department_number").alias("num_ray"),
        F.col("product_sub_department_number").alias("num_sray"),
        F.col("product_type_number").alias("num_typ"),
        F.col("product_sub_type_number").alias("num_styp"),
        "num_typart", *LABELS)


def _keyed(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    keyed = identify_tickets(lines, keep=("num_ray", "num_sray", "num_typ", *LABELS, *extra))
    return keyed.select(
        "customer_sale_date", "entity_number", "client_id", "customer_sale_id",
        F.col("num_ray").alias("product_department_number"), "product_department_label",
        F.col("num_sray").alias("product_sub_department_number"), "product_sub_department_label",
        F.col("num_typ").alias("product_type_number"), "product_type_label",
        "ca_ttc", "marge", "ca_ht", "qte", *extra)


def _scoped(spark: SparkSession, data_dir: str, scope: LineScope) -> DataFrame:
    return eligible_lines(read_table(spark, data_dir, "ticket_lines"),
                          _labelled_hierarchy(spark, data_dir), scope, carry=LABELS)


def items(spark: SparkSession, data_dir: str, scope: LineScope | None = None) -> DataFrame:
    """Basket items of the association scope."""
    return ops.basket_items(_keyed(_scoped(spark, data_dir, scope or association_scope())))


def report_items(spark: SparkSession, data_dir: str, scope: LineScope | None = None) -> DataFrame:
    """Basket items computed once for a report that reads them in several branches.

    Support, pair counts and antecedent totals all start from the items; the
    checkpoint makes them one pass over the till lines instead of one per
    branch.
    """
    return cut_lineage(items(spark, data_dir, scope))


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticket and product type of the association year."""
    return items(spark, data_dir)


def basket_items_with_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket items with the discounts attached to their lines, summed.

    A discount total stands on every line of its article in the ticket, so an
    article on two lines adds it twice.
    """
    lines = attach_discounts(_scoped(spark, data_dir, association_scope()),
                             read_table(spark, data_dir, "ticket_discounts"))
    return ops.basket_items(_keyed(lines, extra=("mnt_rem",)), also=["mnt_rem"])


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickets, revenue and quantity per product type over the year."""
    return ops.item_support(items(spark, data_dir))


def frequent_items(spark: SparkSession, data_dir: str,
                   params: AssociationParams = AssociationParams()) -> DataFrame:
    """Per store, types reaching the store's exact 20th percentile of support."""
    support = ops.item_support(items(spark, data_dir), by="store")
    return ops.frequent_items(support, params.store_quantile, group=("entity_number",)).select(
        "mois", "entity_number", *ops.TYPE_NUMBERS, "nb_tickets_p", "threshold")


def frequent_items_approx(spark: SparkSession, data_dir: str,
                          params: AssociationParams = AssociationParams()) -> DataFrame:
    """Per store, types reaching an approximate 20th percentile of support."""
    support = ops.item_support(items(spark, data_dir), by="store")
    return ops.frequent_items_approx(support, params.store_quantile, ("entity_number",),
                                     params.relative_rank_error).select(
        "entity_number", *ops.TYPE_NUMBERS, "nb_tickets_p", "threshold")


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed type pairs of the year with tickets, consequent revenue and margin."""
    return ops.item_pairs(items(spark, data_dir))


def store_association_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and type pair: association rate and rank from best and worst."""
    return ops.store_association_rates(report_items(spark, data_dir),
                                       AssociationParams().store_quantile)


def monthly_store_association_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rates and store ranks of each month, to see seasonal associations."""
    return ops.monthly_store_association_rates(report_items(spark, data_dir),
                                               AssociationParams().store_quantile)


def top_type_associations(spark: SparkSession, data_dir: str,
                          params: AssociationParams = AssociationParams()) -> DataFrame:
    """The ten types most often bought with each type during the year."""
    return ops.top_associations(report_items(spark, data_dir), params.top_k)


def top_associations_all_transaction_types(spark: SparkSession, data_dir: str,
                                           params: AssociationParams = AssociationParams()
                                           ) -> DataFrame:
    """The yearly top ten, with baskets from all ten sale transaction types."""
    scope = association_scope(transaction_types=SALE_TRANSACTION_TYPES)
    return ops.top_associations(report_items(spark, data_dir, scope), params.top_k)


def top_associations_median_filtered(spark: SparkSession, data_dir: str,
                                     params: AssociationParams = AssociationParams()
                                     ) -> DataFrame:
    """The yearly top ten for antecedents at or above the median support."""
    return ops.top_associations(report_items(spark, data_dir), params.top_k,
                                min_quantile=params.monthly_quantile)


def monthly_type_associations(spark: SparkSession, data_dir: str,
                              params: AssociationParams = AssociationParams()) -> DataFrame:
    """Per month and frequent type, the five types most often bought with it."""
    return ops.monthly_associations(report_items(spark, data_dir), params.monthly_top_k,
                                    params.monthly_quantile)


def type_association_spread(spark: SparkSession, data_dir: str,
                            params: AssociationParams = AssociationParams()) -> DataFrame:
    """Type-to-type associations with best and worst store, top ten per type."""
    return ops.type_association_spread(report_items(spark, data_dir), params.top_k,
                                       params.store_quantile)


def subdepartment_type_association_spread(spark: SparkSession, data_dir: str,
                                          params: AssociationParams = AssociationParams()
                                          ) -> DataFrame:
    """Sub-department-to-type associations with best and worst store."""
    return ops.subdepartment_type_spread(report_items(spark, data_dir), params.top_k,
                                         params.store_quantile)


def subdepartment_association_spread(spark: SparkSession, data_dir: str,
                                     params: AssociationParams = AssociationParams()
                                     ) -> DataFrame:
    """Sub-department-to-sub-department associations with best and worst store."""
    return ops.subdepartment_spread(report_items(spark, data_dir), params.top_k,
                                    params.store_quantile)


def frequent_type_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of two or more types that at least 0.5 % of the year's tickets hold together."""
    return itemsets.frequent_type_sets(items(spark, data_dir))
