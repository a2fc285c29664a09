"""The store dashboard on made-up months, and as a published table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as M

from pyspark.sql import functions as F

from storemix.operators import dashboard
from storemix.plans.dashboard import DASHBOARD_TABLE, store_month_dashboard
from storemix.plans.sale_types import store_sale_type_mart
from storemix.sources.sinks import read_published
from tests.conftest import data_dir
from tests.test_worked_examples import values

D = dt.date
RATES = ("mois date, num_mag bigint, nb_pascai_transf_corr_up bigint, nb_visiteurs_corr_up bigint, "
         "nb_pascai_transf_n_1_corr_up bigint, nb_visiteurs_n_1_corr_up bigint")
TYPES = "mois date, num_mag bigint, type_vente string, nb_tickets bigint, ca_ttc decimal(28,2)"


def test_stores_of_one_side_only_keep_their_row(spark):
    before, now = D(2023, 3, 1), D(2024, 3, 1)
    monthly = spark.createDataFrame([
        (before, 45, "LS sans acte de vente", 4, M(80)), (before, 50, "LS sans acte de vente", 1, M(7)),
        (now, 45, "LS sans acte de vente", 2, M(50)), (now, 45, "LS avec acte de vente", 1, M(30)),
        (now, 45, "Vente projet sans rdv", 1, M(15)), (now, 45, "Vente projet avec rdv", 1, M(5)),
        (now, 60, "LS sans acte de vente", 0, M(0))], TYPES)
    rates = spark.createDataFrame([(now, 45, 30, 60, 1, 4), (now, 50, 5, 0, None, 4)], RATES)
    got = {(r.mois, r.num_mag): tuple(r)[2:] for r in dashboard.store_month_dashboard(monthly, rates).collect()}
    none = None
    assert got == {(before, 45): (4, M(80), none, 20.0, 0.0, 0.0, none, none), (before, 50): (1, M(7), none, 7.0, 0.0, 0.0, none, none),
                   (now, 45): (5, M(100), M(80), 20.0, 0.2, 0.3, 0.5, 0.25), (now, 50): (none, none, M(7), none, none, none, none, none),
                   (now, 60): (0, M(0), none, none, none, none, none, none)}


def test_published_dashboard_agrees_with_the_store_mart(spark):
    spark.conf.set("spark.storemix.asOf", "2025-02-10")
    try:
        table = store_month_dashboard(spark, data_dir("odd"))
        mart = store_sale_type_mart(spark, data_dir("odd"))
    finally:
        spark.conf.unset("spark.storemix.asOf")
    assert table.exceptAll(read_published(spark, DASHBOARD_TABLE)).count() == 0
    columns = ["mois", "num_mag", "nb_tickets", "ca_ttc"]
    closed = mart.where((F.col("mois") < "2025-02-01") & F.col("num_mag").isNotNull())
    sold = table.where("nb_tickets is not null")
    assert values(sold, *columns) == values(closed, *columns) and table.where("mois >= '2025-02-01'").count() == 0
