"""Physical plan checks and cross-mart properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storemix.plans import baskets, conversion, intraday, sale_types
from storemix.plans.sale_types import build_staging, department_mart, store_mart, subdepartment_mart
from storemix.config import marts_v1
from storemix.session import run_date
from storemix.sources.tables import read_table
from tests.conftest import data_dir, normalise

PLANNED = {
    "quarter_hour_store_kpis": intraday.quarter_hour_store_kpis,
    "store_sale_type_mart": sale_types.store_sale_type_mart,
    "type_association_spread": baskets.type_association_spread,
    "monthly_type_associations": baskets.monthly_type_associations,
    "monthly_conversion_mart": conversion.monthly_conversion_mart,
    "link_sales_documents": sale_types.link_sales_documents,
}


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plans_stay_in_the_jvm_without_pair_products(spark, capsys, name):
    text = plan_text(PLANNED[name](spark, data_dir("sf0.001")), capsys)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_intraday_scan_is_pruned_and_filtered_at_the_source(spark, capsys):
    text = plan_text(intraday.quarter_hour_store_kpis(spark, data_dir("sf0.001")), capsys)
    scan = [block for block in text.split("\n\n") if "ticket_lines.parquet" in block][0]
    assert "PushedFilters" in scan and "dat_vte" in scan.split("PushedFilters")[1].split("\n")[0]
    read_schema = scan.split("ReadSchema:")[1].split("\n")[0]
    assert "mnt_mrg" not in read_schema and "num_cde" not in read_schema


def test_marts_agree_on_revenue_and_sale_types_add_up(spark):
    staged = build_staging(spark, data_dir("sf0.01"), marts_v1(run_date(spark)), "staging_probe")
    marts = [store_mart(staged), department_mart(staged), subdepartment_mart(staged)]
    totals = []
    for mart in marts:
        known = mart.where(F.col("num_mag").isNotNull())
        row = known.agg(F.sum("ca_ttc").alias("ca"),
                        F.sum(F.col("ca_ttc_sans_acte") + F.col("ca_ttc_avec_acte")
                              + F.col("ca_ttc_sans_rdv") + F.col("ca_ttc_avec_rdv")).alias("split"),
                        F.sum(F.col("nb_tickets") - F.col("nb_tic_sans_acte")
                              - F.col("nb_tic_avec_acte") - F.col("nb_tic_sans_rdv")
                              - F.col("nb_tic_avec_rdv")).alias("gap")).collect()[0]
        assert row.ca == row.split and row.gap == 0
        totals.append(row.ca)
    assert totals[0] == totals[1] == totals[2]


def test_regrouping_keeps_rows_and_sums(spark):
    from storemix.plans.sale_types import _linked
    linked, _ = _linked(spark, data_dir("sf0.01"), marts_v1(run_date(spark)))
    staged = build_staging(spark, data_dir("sf0.01"), marts_v1(run_date(spark)), "staging_probe")
    a = linked.agg(F.count(F.lit(1)), F.sum("ca_ttc")).collect()[0]
    b = staged.agg(F.count(F.lit(1)), F.sum("ca_ttc")).collect()[0]
    assert tuple(a) == tuple(b)


def test_regrouping_finds_loose_lines_partitioned_by_customer_and_day(spark, capsys):
    text = plan_text(sale_types.regrouped_staging(spark, data_dir("sf0.001"), marts_v1(run_date(spark))), capsys)
    moves = [line for line in text.splitlines() if "hashpartitioning(" in line]
    # Lines with a slip number and those without one, each read and moved for itself.
    assert sum("hashpartitioning(num_rgrpcli" in line and "dat_vte" in line for line in moves) == 2
    assert not any("hashpartitioning(customer_sale_id" in line for line in moves)


def test_lines_with_an_order_move_before_they_get_their_ticket_id(spark, capsys):
    old = _with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    try:
        ordered, _ = sale_types._lines_by_order(spark, data_dir("sf0.001"), marts_v1(run_date(spark)), partitioned=True)
        moves = [line for line in plan_text(ordered, capsys).splitlines() if "hashpartitioning(" in line]
    finally:
        _restore(spark, old)
    assert sum("hashpartitioning(num_ett" in line for line in moves) == 1
    assert not any("hashpartitioning(entity_number" in line for line in moves)


def test_slips_numbered_zero_match_lines_of_that_number(spark, tmp_path):
    """A slip number of 0 mostly means none, but a slip may have it."""
    import os

    source, folder = data_dir("sf0.001"), str(tmp_path)
    for name in os.listdir(source):
        if name.endswith(".parquet") and name not in ("ticket_lines.parquet", "sales_slips.parquet"):
            os.symlink(f"{source}/{name}", f"{folder}/{name}")
    lines = read_table(spark, source, "ticket_lines")
    slips = read_table(spark, source, "sales_slips")
    lines.withColumn("num_bulvte", F.lit(0).cast("bigint")).write.parquet(f"{folder}/ticket_lines.parquet")
    slips.withColumn("num_trn", F.lit(0).cast("bigint")).write.parquet(f"{folder}/sales_slips.parquet")
    linked = sale_types.link_sales_documents(spark, folder)
    assert linked.where("num_bve = 0").count() > 0
    assert linked.where("num_bve is null").count() > 0


def test_pair_counts_are_symmetric_and_rates_are_fractions(spark):
    pairs = baskets.item_pairs(spark, data_dir("sf0.01"))
    forward = pairs.select(F.col("type_principal").alias("a"), F.col("type_associe").alias("b"),
                           "nb_combinaisons")
    backward = pairs.select(F.col("type_associe").alias("a"), F.col("type_principal").alias("b"),
                            "nb_combinaisons")
    assert forward.exceptAll(backward).count() == 0
    rates = baskets.store_association_rates(spark, data_dir("sf0.01"))
    assert rates.where((F.col("taux_asso") <= 0) | (F.col("taux_asso") > 1)).count() == 0


def test_bucketed_lines_are_summed_per_ticket_without_a_shuffle(spark, capsys):
    bucketed = sale_types.bucketed_ticket_totals(spark, data_dir("odd"))
    assert "Exchange" not in plan_text(bucketed, capsys)
    assert normalise(bucketed.collect()) == normalise(sale_types.ticket_totals(spark, data_dir("odd")).collect())


def test_mart_groups_tickets_only_after_summing_lines_per_article(spark, capsys):
    staged = build_staging(spark, data_dir("sf0.001"), marts_v1(run_date(spark)),
                           "staging_plan_probe")
    capsys.readouterr()
    store_mart(staged).explain()
    lines = [line.strip() for line in capsys.readouterr().out.splitlines()]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    # Monthly aggregate, ticket partitioning, ticket-article partial aggregate.
    assert len(exchanges) == 3
    assert not any("Join" in line for line in lines)
    by_ticket = [i for i in exchanges if "REPARTITION_BY_NUM" in lines[i]]
    assert len(by_ticket) == 1
    below = lines[by_ticket[0] + 1:]
    assert below[0].startswith("+- HashAggregate") and "Exchange" in below[1]
    assert "partial_" in below[2]


@pytest.mark.parametrize("name", ["store_sale_type_mart", "service_penetration", "department_sale_type_mart", "subdepartment_sale_type_mart", "department_local_sale_type_mart"])
def test_marts_move_regrouped_rows_by_ticket_once(spark, capsys, name):
    text = plan_text(getattr(sale_types, name)(spark, data_dir("sf0.001")), capsys)
    moves = [line for line in text.splitlines() if "hashpartitioning(" in line]
    assert sum("hashpartitioning(customer_sale_id" in line for line in moves) == 1


def test_department_marts_move_one_sum_per_measure_and_sale_type(spark, capsys):
    text = plan_text(sale_types.department_sale_type_mart(spark, data_dir("sf0.001")), capsys)
    assert "hashpartitioning(mois" in text
    monthly = [line for line in text.splitlines() if "hashpartitioning(mois" in line]
    assert any("type_vente" in line for line in monthly)


@pytest.mark.parametrize("name", ["top_type_associations", "monthly_type_associations",
                                  "type_association_spread"])
def test_reports_read_the_till_lines_once(spark, capsys, name):
    # The items are checkpointed before the report is planned, so the report's
    # branches (support, pairs, totals) start from them, not from the scan.
    text = plan_text(getattr(baskets, name)(spark, data_dir("sf0.001")), capsys)
    assert "ticket_lines.parquet" not in text
    assert "ExistingRDD" in text


def _with_conf(spark, settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    return old


def _restore(spark, old):
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_salted_joins_equal_plain_joins_and_spread_rows_that_cannot_match(spark):
    from storemix.operators.joins import left_join_present

    left_rows = ([(None, i) for i in range(3000)]             # a third with no key
                 + [(k % 1500, 10_000 + k) for k in range(3000)]  # every key twice
                 + [(None, 1), (7, 10_007)] * 3)              # repeated rows
    left = spark.createDataFrame(left_rows, "k bigint, v bigint").repartition(8)
    right = spark.createDataFrame([(k, k * 2) for k in range(0, 3000, 2)], "rk bigint, w bigint")
    cond = F.col("k") == F.col("rk")
    old = _with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1",
                             "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    try:
        for how in ("left", "left_anti"):
            salted = left_join_present(left, right, cond, ["k"], how=how)
            plain = left.join(right, cond, how)
            assert sorted(map(tuple, salted.collect()), key=repr) == \
                sorted(map(tuple, plain.collect()), key=repr)
        sizes = [r["n"] for r in left_join_present(left, right, cond, ["k"])
                 .groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n"))
                 .collect()]
        assert max(sizes) <= 2 * sum(sizes) / len(sizes)
    finally:
        _restore(spark, old)
