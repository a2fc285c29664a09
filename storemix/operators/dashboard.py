"""The monthly store dashboard: sales and conversion of each store beside last year's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemix.config import SALE_TYPE_ASSISTED, SALE_TYPE_PROJECT, SALE_TYPE_PROJECT_WITH_APPOINTMENT

STORE_MONTH = ["mois", "num_mag"]


def _ratio(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` as a double, null where that would divide by zero."""
    return F.try_divide(F.col(part).cast("double") if isinstance(part, str) else part.cast("double"),
                        F.col(whole).cast("double") if isinstance(whole, str) else whole.cast("double"))


def store_sales(monthly_types: DataFrame) -> DataFrame:
    """Tickets and revenue per month and store, with the revenue of project and assisted selling."""
    of = lambda *kinds: F.coalesce(F.sum(F.when(F.col("type_vente").isin(*kinds), F.col("ca_ttc"))), F.lit(0))
    return (monthly_types.groupBy(*STORE_MONTH)
            .agg(F.sum("nb_tickets").alias("nb_tickets"), F.sum("ca_ttc").cast("decimal(28,2)").alias("ca_ttc"),
                 of(SALE_TYPE_PROJECT, SALE_TYPE_PROJECT_WITH_APPOINTMENT).alias("_project"),
                 of(SALE_TYPE_ASSISTED).alias("_assisted")))


def store_month_dashboard(monthly_types: DataFrame, conversion: DataFrame) -> DataFrame:
    """One row per month and store that has sales or conversion figures.

    ``monthly_types`` are the rows of ``monthly_sale_types``, ``conversion``
    those of the monthly conversion mart.  A store found in only one of them
    has nulls for the other.  Last year's revenue is the store's own, twelve
    months earlier.  All inputs hold a few rows per store and month.
    """
    sales = store_sales(monthly_types)
    last_year = sales.select(F.add_months("mois", 12).alias("mois"), "num_mag", F.col("ca_ttc").alias("ca_ttc_n_1"))
    rates = conversion.select(
        *STORE_MONTH, _ratio("nb_pascai_transf_corr_up", "nb_visiteurs_corr_up").alias("tx_transfo"),
        _ratio("nb_pascai_transf_n_1_corr_up", "nb_visiteurs_n_1_corr_up").alias("tx_transfo_n_1"))
    return (sales.join(rates, STORE_MONTH, "full").join(last_year, STORE_MONTH, "left")
            .select(*STORE_MONTH, "nb_tickets", "ca_ttc", "ca_ttc_n_1", _ratio("ca_ttc", "nb_tickets").alias("panier_moyen"),
                    _ratio("_project", "ca_ttc").alias("part_projet"), _ratio("_assisted", "ca_ttc").alias("part_acte"),
                    "tx_transfo", "tx_transfo_n_1"))
