"""Till lines: scoping, ticket ids, discounts and per-ticket totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemix.config import SERVICE_ARTICLE_KIND, LineScope
from storemix.functions import month_start, signed_count, ticket_id
from storemix.sources.sinks import staged
from storemix.sources.tables import date_between

LINE_COLUMNS = ("dat_vte", "num_ett", "num_rgrpcli", "num_tic", "heu_tic", "num_cai",
                "num_typett", "num_bu", "num_typtrn", "num_cde", "num_ligcde", "num_bulvte",
                "num_art", "mnt_ttcdevbu", "mnt_ht", "mnt_mrg", "qte_art")
HIERARCHY_NUMBERS = ("num_ray", "num_sray", "num_typ", "num_styp", "num_typart")
# Type of summed money and quantities.
MONEY = "decimal(28,2)"


def eligible_lines(lines: DataFrame, hierarchy: DataFrame, scope: LineScope,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Till lines of one analysis scope with their article's hierarchy numbers.

    Every scope keeps business unit 1 and store type 1, a date range and a set
    of transaction types.  With ``scope.article_filter`` the article must be
    known and not a service; otherwise unknown articles stay with a null
    hierarchy.  A line repeats once per row its article has in ``hierarchy``
    (an article whose node carries two labels is counted under each).  A null
    in a tested column fails the test.  ``carry`` lists extra ``hierarchy``
    columns (labels, for instance) to attach as well.

    The hierarchy is written once and read back, so Spark knows its size and
    joins it without moving the till lines as long as it is small.
    """
    cond = (F.col("num_bu") == 1) & (F.col("num_typett") == 1)
    cond = cond & date_between("dat_vte", scope.start, scope.end)
    cond = cond & F.col("num_typtrn").isin(list(scope.transaction_types))
    if scope.excluded_store is not None:
        cond = cond & (F.col("num_ett") != scope.excluded_store)
    scoped = lines.select(*LINE_COLUMNS).where(cond)

    h = hierarchy.select("num_art", *HIERARCHY_NUMBERS, *carry)
    if scope.article_filter:
        h = h.where(F.col("num_typart") != SERVICE_ARTICLE_KIND)
        if scope.excluded_department is not None:
            h = h.where(F.col("num_ray") != scope.excluded_department)
    how = "inner" if scope.article_filter else "left"
    return (scoped.join(staged(h, "hierarchy"), "num_art", how)
            .select(*LINE_COLUMNS, *HIERARCHY_NUMBERS, *carry))


KEYED_COLUMNS = ("customer_sale_id", "customer_sale_date", "entity_number", "client_id",
                 "num_cde", "num_ligcde", "num_bulvte", "num_art",
                 "ca_ttc", "ca_ht", "marge", "qte")


def identify_tickets(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Key every till line by its composite ticket id and rename the measures.

    ``customer_sale_id`` is ``yyyyMMdd~num_tic~heu_tic~num_cai~num_ett~
    num_typett~num_bu``, null when a part is null.  ``keep`` lists extra
    input columns to carry (for instance the hierarchy numbers).
    """
    return lines.select(
        ticket_id("dat_vte", "num_tic", "heu_tic", "num_cai", "num_ett", "num_typett", "num_bu")
        .alias("customer_sale_id"),
        F.col("dat_vte").alias("customer_sale_date"),
        F.col("num_ett").alias("entity_number"),
        F.col("num_rgrpcli").alias("client_id"),
        "num_cde", "num_ligcde", "num_bulvte", "num_art",
        F.col("mnt_ttcdevbu").alias("ca_ttc"),
        F.col("mnt_ht").alias("ca_ht"),
        F.col("mnt_mrg").alias("marge"),
        F.col("qte_art").alias("qte"),
        *keep,
    )


DISCOUNT_KEYS = ["num_tic", "heu_tic", "dat_vte", "num_art"]


def discount_totals(discounts: DataFrame) -> DataFrame:
    """Discounts summed per ticket number, time, date and discounted article."""
    return (discounts
            .select("num_tic", "heu_tic", "dat_vte",
                    F.coalesce("num_artfils", "num_art").alias("num_art"), "mnt_rem")
            .groupBy(*DISCOUNT_KEYS).agg(F.sum("mnt_rem").alias("mnt_rem")))


def attach_discounts(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Attach to each line the total discount of its ticket number, time,
    date and article.

    The discounted article is the child article when given, else the
    article.  Discounts are summed before the join, so the join never changes
    the row count; as the key has no store or till, every line of that
    article in the ticket carries the full total.
    """
    return lines.join(discount_totals(discounts), DISCOUNT_KEYS, "left")


def monthly_discounts(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Revenue, discounts and discount rate per month, store and department.

    ``lines`` are till lines with ``num_ray``, one row per line.  A discount
    total counts once, however many lines its article has in the ticket; where
    several stores share its key, the lowest store number gets it.  Totals
    without a line are left out.
    """
    sold = lines.groupBy(*DISCOUNT_KEYS, "num_ett", "num_ray").agg(F.sum("mnt_ttcdevbu").alias("ca_ttc"))
    place = F.row_number().over(Window.partitionBy(*DISCOUNT_KEYS).orderBy("num_ett", "num_ray"))
    placed = sold.withColumn("_place", place).join(discount_totals(discounts), DISCOUNT_KEYS, "left")
    own = F.when(F.col("_place") == 1, F.col("mnt_rem"))
    return (placed.groupBy(month_start(F.col("dat_vte")).alias("mois"), "num_ett", "num_ray")
            .agg(F.sum("ca_ttc").cast(MONEY).alias("ca_ttc"),
                 F.coalesce(F.sum(own), F.lit(0)).cast(MONEY).alias("mnt_rem"),
                 F.count(own).alias("nb_remises"))
            .withColumn("taux_remise", F.try_divide(F.col("mnt_rem").cast("double"),
                                                    (F.col("ca_ttc") + F.col("mnt_rem")).cast("double"))))


def ticket_totals(keyed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per ticket (id, date, store) and optional extra keys.

    Sums the four measures, signs the ticket (+1 when its revenue sum is
    >= 0, else -1, also when null), and counts distinct articles; without
    ``by`` it also counts distinct departments.  Null ids group together per
    date and store.  The sign is decided at this grain, so totals of one
    grain cannot be rolled up from another.

    Lines are first summed per article, which shrinks the input before the
    distinct counts; a department is a property of its article, so distinct
    departments are counted over those per-article rows.
    """
    keys = ["customer_sale_id", "customer_sale_date", "entity_number", *by]
    per_article = (keyed.groupBy(*keys, "num_art")
                   .agg(F.sum("ca_ttc").alias("ca_ttc"), F.sum("ca_ht").alias("ca_ht"),
                        F.sum("marge").alias("marge"), F.sum("qte").alias("qte"),
                        *([] if "num_ray" in by else [F.max("num_ray").alias("num_ray")])))
    aggs = [F.sum(c).cast(MONEY).alias(c) for c in ("ca_ttc", "ca_ht", "marge", "qte")]
    aggs.append(F.count("num_art").alias("nb_articles"))
    if not by:
        aggs.append(F.count_distinct("num_ray").alias("nb_rayons"))
    out = per_article.groupBy(*keys).agg(*aggs).withColumn("cpt_tic", signed_count("ca_ttc"))
    cols = [*keys, "cpt_tic", "ca_ttc", "ca_ht", "marge", "qte", "nb_articles"]
    if not by:
        cols.append("nb_rayons")
    return out.select(*cols)
