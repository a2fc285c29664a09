"""Store attractiveness: who buys, private or trade, new or returning.

Sale lines are de-duplicated, tagged with each customer's professional and
lifecycle segment of the sale month (monthly snapshots, exact-month match),
reduced to one row per ticket, and summed per month and store.  Anonymous
lines skip the snapshot joins altogether instead of crowding the null-key
partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemix.config import (
    LIFECYCLE_NEW,
    LIFECYCLE_RETURNING,
    LIFECYCLE_UNIDENTIFIED,
    SERVICE_ARTICLE_KIND,
    TYP_CLI_HOME_TRADE,
    TYP_CLI_OTHER_TRADE,
    TYP_CLI_PRIVATE,
    TYP_PRO_PRIVATE,
    TYP_PRO_PROFESSIONAL,
)
from storemix.functions import month_start, signed_count
from storemix.operators.joins import left_join_present
from storemix.operators.tickets import MONEY
from storemix.sources.tables import date_between

AMOUNT = "customer_sale_line_amount_vat_included"
DEPARTMENT = "product_nomenclature_department_number"


def distinct_sale_lines(sale_lines: DataFrame, nomenclature: DataFrame, start: dt.date,
                        end: dt.date) -> DataFrame:
    """De-duplicated sale lines of unit 1 and store type 1, without services.

    The product department comes from the nomenclature row whose product
    number, read as an integer, equals the line's.  The de-duplication has no
    article or line number, so two lines of one ticket with the same
    customer, flag, department and amount count once.
    """
    kept = sale_lines.where(
        (F.col("business_unit_id") == 1) & (F.col("entity_type_number") == 1)
        & (F.col("flag_ignore_sale") == 0)
        & (F.col("product_type_number") != SERVICE_ARTICLE_KIND)
        & date_between("customer_sale_date", start, end))
    nom = nomenclature.select(F.col("product_number").try_cast("bigint").alias("_nom_product"),
                              F.col(DEPARTMENT))
    joined = left_join_present(kept, nom, F.col("product_number") == F.col("_nom_product"),
                               ["product_number"])
    return joined.select("entity_number", "customer_sale_date", "customer_sale_id", "client_id",
                         "flag_sale", DEPARTMENT, AMOUNT).distinct()


def professional_segments(snapshots: DataFrame, accounts: DataFrame,
                          trade_codes: DataFrame) -> DataFrame:
    """Private, home-trade or other professional per customer and snapshot.

    Either flag at 1 makes a professional; a listed (trimmed) activity code
    makes a home-trade professional.  Both flags at 0 make a private
    customer; anything else is null.  A customer with a listed and an
    unlisted code gets two rows.
    """
    acc = (accounts.select(F.col("idclient_ens").try_cast("bigint").alias("_acc_client"),
                           F.trim(F.col("ape")).alias("_ape"))
           .distinct())
    codes = trade_codes.select(F.trim(F.col("ape_code")).alias("_code"),
                               F.lit(True).alias("_listed")).distinct()
    with_acc = left_join_present(snapshots, acc, F.col("num_cli") == F.col("_acc_client"),
                                 ["num_cli"])
    with_codes = left_join_present(with_acc, codes, F.col("_ape") == F.col("_code"), ["_ape"])
    pro = (F.col("top_pro_avere") == 1) | (F.col("top_suspicion_pro") == 1)
    priv = (F.col("top_pro_avere") == 0) & (F.col("top_suspicion_pro") == 0)
    pro = F.coalesce(pro, F.lit(False))
    priv = F.coalesce(priv, F.lit(False))
    typ_pro = F.when(pro, F.lit(TYP_PRO_PROFESSIONAL)).when(priv, F.lit(TYP_PRO_PRIVATE))
    typ_cli = (F.when(pro & F.col("_listed").isNotNull(), F.lit(TYP_CLI_HOME_TRADE))
               .when(pro, F.lit(TYP_CLI_OTHER_TRADE))
               .when(priv, F.lit(TYP_CLI_PRIVATE)))
    return with_codes.select("num_cli", "date_histo", typ_pro.alias("typ_pro"),
                             typ_cli.alias("typ_cli")).distinct()


def current_snapshots(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """Snapshots of the run month only."""
    return snapshots.where(F.col("date_histo") == F.lit(as_of.replace(day=1)))


def lifecycle_segments(segments: DataFrame, members: DataFrame, start: dt.date) -> DataFrame:
    """New, returning or unidentified status per household member and month.

    Segments dated from ``start`` spread to the household's active members
    (unit 1, status 1) and move one month back.  A household without member
    keeps a null customer, or -1 when it is unidentified.  ``top_nouveau``
    is 1 for new, 0 for returning, -1 for unidentified, else null.
    """
    seg = segments.where(F.col("date_histo") >= F.lit(start))
    mem = (members.where((F.col("num_bu") == 1) & (F.col("cod_sta") == 1))
           .select(F.col("num_cliphy"), F.col("num_foy").alias("_mem_foy")).distinct())
    joined = left_join_present(seg, mem, F.col("num_foy") == F.col("_mem_foy"), ["num_foy"])
    label = F.col("meta_segmentation")
    client = F.coalesce(F.col("num_cliphy"),
                        F.when(label == LIFECYCLE_UNIDENTIFIED, F.lit(-1).cast("bigint")))
    top = (F.when(label.isin(*LIFECYCLE_NEW), F.lit(1))
           .when(label.isin(*LIFECYCLE_RETURNING), F.lit(0))
           .when(label == LIFECYCLE_UNIDENTIFIED, F.lit(-1))).cast("int")
    return joined.select(F.add_months(F.col("date_histo"), -1).alias("date_histo"),
                         client.alias("client_id"), top.alias("top_nouveau"))


def segment_tickets(lines: DataFrame, professional: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """One row per ticket, store, date and customer with that month's segments.

    Every snapshot of the customer dated the first day of the sale month
    counts, so two matching snapshots double the revenue.  Snapshots are
    reduced to one row per customer and month with their number first, so a
    sale line joins at most one row of each table.  Each segment attribute is
    its own maximum.
    """
    l = lines.withColumn("_month", month_start(F.col("customer_sale_date")))
    p = (professional.groupBy(F.col("num_cli").alias("_p_client"), F.col("date_histo").alias("_p_month"))
         .agg(F.max("typ_pro").alias("typ_pro"), F.max("typ_cli").alias("typ_cli"),
              F.count(F.lit(1)).alias("_p_rows")))
    s = (lifecycle.groupBy(F.col("client_id").alias("_s_client"), F.col("date_histo").alias("_s_month"))
         .agg(F.max("top_nouveau").alias("top_nouveau"), F.count(F.lit(1)).alias("_s_rows")))
    with_p = left_join_present(l, p, (F.col("client_id") == F.col("_p_client"))
                               & (F.col("_month") == F.col("_p_month")), ["client_id", "_month"])
    with_s = left_join_present(with_p, s, (F.col("client_id") == F.col("_s_client"))
                               & (F.col("_month") == F.col("_s_month")), ["client_id", "_month"])
    repeats = (F.coalesce("_p_rows", F.lit(1)) * F.coalesce("_s_rows", F.lit(1))).cast("decimal(10,0)")
    return (with_s.groupBy("entity_number", "customer_sale_date", "customer_sale_id", "client_id")
            .agg(F.max("typ_pro").alias("typ_pro"), F.max("typ_cli").alias("typ_cli"),
                 F.max("top_nouveau").alias("top_nouveau"),
                 F.sum(F.col(AMOUNT) * repeats).cast(MONEY).alias("ca_ttc"),
                 F.count_distinct(DEPARTMENT).alias("nb_rayons"))
            .select("entity_number", "customer_sale_date", "customer_sale_id", "client_id",
                    "typ_pro", "typ_cli", "top_nouveau", "ca_ttc",
                    signed_count("ca_ttc").alias("cpt_tic"), "nb_rayons"))


def store_attractiveness_mart(tickets: DataFrame) -> DataFrame:
    """Month x store customer mix: 20 measures of tickets and revenue.

    *Identified* means a customer id; every segment below requires it.  New
    is ``top_nouveau`` 1 or null, returning is 0; private is
    ``1 - Particuliers`` or a null ``typ_pro``.
    """
    ident = F.col("client_id").isNotNull()
    tic = F.col("cpt_tic")
    ca = F.col("ca_ttc")
    new = (F.col("top_nouveau") == 1) | F.col("top_nouveau").isNull()
    old = F.col("top_nouveau") == 0
    part_cli = (F.col("typ_cli") == TYP_CLI_PRIVATE) | F.col("typ_pro").isNull()
    part_pro = (F.col("typ_pro") == TYP_PRO_PRIVATE) | F.col("typ_pro").isNull()
    home = F.col("typ_cli") == TYP_CLI_HOME_TRADE
    other = F.col("typ_cli") == TYP_CLI_OTHER_TRADE

    def s(cond, value):
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), value).otherwise(F.lit(0)))

    return (tickets.groupBy(month_start(F.col("customer_sale_date")).alias("mois"),
                            "entity_number")
            .agg(F.count_distinct("client_id").alias("nb_clients"),
                 F.count_distinct(F.when((tic == 1) & ident, F.col("customer_sale_id")))
                  .alias("nb_tickets_clients"),
                 F.sum(tic).alias("nb_tickets"),
                 s(F.col("nb_rayons") > 1, tic).alias("nb_tickets_multi_rayon"),
                 F.sum(tic * F.col("nb_rayons")).alias("nb_rayon_tickets"),
                 s(ident, tic).alias("nb_tickets_id"),
                 s(~ident, tic).alias("nb_tickets_non_id"),
                 s(~ident, ca).alias("ca_non_id"),
                 s(ident & new, tic).alias("nb_tickets_nouveaux"),
                 s(ident & old, tic).alias("nb_tickets_anciens"),
                 s(ident & part_cli, tic).alias("nb_tickets_parts"),
                 s(ident & home, tic).alias("nb_tickets_pros"),
                 s(ident & other, tic).alias("nb_tickets_autres_pros"),
                 s(ident & part_cli, ca).alias("ca_parts"),
                 s(ident & home, ca).alias("ca_pros"),
                 s(ident & other, ca).alias("ca_autres_pros"),
                 s(ident & part_pro & new, tic).alias("nb_tickets_parts_nouveaux"),
                 s(ident & home & new, tic).alias("nb_tickets_pros_nouveaux"),
                 s(ident & part_pro & old, tic).alias("nb_tickets_parts_anciens"),
                 s(ident & home & old, tic).alias("nb_tickets_pros_anciens")))


def store_month_customers_approx(tickets: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct identified customers per month and store.

    A HyperLogLog++ sketch per group replaces the exact distinct count, so
    memory stays bounded however many customers a store has.
    """
    return (tickets.groupBy(month_start(F.col("customer_sale_date")).alias("mois"),
                            "entity_number")
            .agg(F.approx_count_distinct("client_id", relative_error).alias("nb_clients_approx")))
