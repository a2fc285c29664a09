"""Hand-built cases for the business rules, each on a few rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storemix.config import IntradayParams
from storemix.functions import signed_count, ticket_id
from storemix.operators import baskets, conversion, customers, documents, intraday
from storemix.operators import tickets
from storemix.operators.products import product_display_labels, product_hierarchy

D = dt.date


def df(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_ticket_id_is_plain_and_null_when_a_part_is_missing(spark):
    rows = df(spark, "d date, t bigint, h bigint, c bigint, s bigint, e bigint, u bigint",
              [(D(2024, 3, 5), 12, 70509, 3, 45, 1, 1), (D(2024, 3, 5), 12, 70509, None, 45, 1, 1)])
    got = [r[0] for r in rows.select(ticket_id("d", "t", "h", "c", "s", "e", "u")).collect()]
    assert got == ["20240305~12~70509~3~45~1~1", None]


def test_signed_count_of_zero_and_null_sums(spark):
    rows = df(spark, "x decimal(18,2)", [(Decimal("0"),), (None,), (Decimal("-0.01"),)])
    assert [r[0] for r in rows.select(signed_count("x")).collect()] == [1, -1, -1]


KEYED = ("customer_sale_id string, customer_sale_date date, entity_number bigint, "
         "client_id bigint, num_cde bigint, num_ligcde bigint, num_bulvte bigint, num_art bigint, "
         "ca_ttc decimal(18,2), ca_ht decimal(18,2), marge decimal(18,2), qte decimal(18,2), "
         "num_ray bigint, num_sray bigint, num_typ bigint")


def keyed_row(tid, amount, ray, art=1, client=7, cde=None, lig=None, bve=0, day=D(2024, 1, 5),
              store=45, sray=10, typ=10):
    a = Decimal(str(amount)) if amount is not None else None
    return (tid, day, store, client, cde, lig, bve, art, a, a, a, Decimal("1"), ray, sray, typ)


def test_sign_is_decided_at_each_grain(spark):
    lines = df(spark, KEYED, [keyed_row("T", 100, 1, art=1), keyed_row("T", -30, 2, art=2)])
    store = tickets.ticket_totals(lines).collect()[0]
    assert (store.cpt_tic, store.nb_rayons, store.nb_articles) == (1, 2, 2)
    dept = {r.num_ray: r.cpt_tic for r in tickets.ticket_totals(lines, by=["num_ray"]).collect()}
    assert dept == {1: 1, 2: -1}


def test_only_the_line_paying_the_web_order_is_dropped(spark):
    lines = df(spark, KEYED, [keyed_row("A", 10, 1, art=5, cde=99, lig=1),
                              keyed_row("B", 10, 1, art=5, cde=99, lig=0),
                              keyed_row("C", 10, 1, art=5, cde=99, lig=1, client=None)])
    orders = df(spark, "num_trn bigint, num_ligtrn bigint, num_art bigint, num_rgrpcli bigint, "
                       "num_ett_tic bigint, top_web_retrait bigint",
                [(99, 0, 5, 7, 45, 1), (99, 0, 5, 7, 45, 1)])
    kept = sorted(r.customer_sale_id for r in documents.exclude_web_pickups(lines, orders).collect())
    assert kept == ["B", "C"]


def test_appointment_window_includes_both_ends(spark):
    attended = df(spark, "customer_group_number bigint, appointment_begin_date date, numrayon bigint",
                  [(7, D(2024, 1, 1), 3)])
    begin = D(2024, 1, 1)
    orders = df(spark, "num_trn bigint, num_ligtrn bigint, num_art bigint, num_ray bigint, "
                       "num_rgrpcli bigint, num_ett bigint, dat_trn date, dat_rtr date, "
                       "cod_offori string",
                [(gap + 1000, 0, 1, 3, 7, 45, begin + dt.timedelta(days=gap), None, "SIM")
                 for gap in (-1, 0, 180, 181)])
    flags = {r.num_trn - 1000: (r.top_only_appointement_cmd, r.top_appointement_cmd,
                                r.top_simulation_cmd)
             for r in documents.attribute_orders(orders, attended).collect()}
    assert flags == {-1: (0, 0, 1), 0: (1, 1, 1), 180: (1, 1, 1), 181: (0, 0, 1)}


def test_appointment_window_is_the_same_on_every_day(spark):
    # One customer per appointment day, over more days than the window is long.
    days = range(0, 190, 7)
    attended = df(spark, "customer_group_number bigint, appointment_begin_date date, numrayon bigint",
                  [(k, D(2024, 1, 1) + dt.timedelta(days=k + far), 3) for k in days for far in (0, 1000)])
    slips = df(spark, "num_trn bigint, num_art bigint, num_ray bigint, num_rgrpcli bigint, num_ett bigint, "
                      "dat_trn date, cod_offori string",
               [(gap + 1000, 1, 3, k, 45, D(2024, 1, 1) + dt.timedelta(days=k + gap), None)
                for k in days for gap in (-1, 0, 180, 181)])
    flags = {(r.num_bve - 1000, r.top_only_appointement_bve)
             for r in documents.attribute_sales_slips(slips, attended).collect()}
    assert flags == {(-1, 0), (0, 1), (180, 1), (181, 0)}


STAGED = ("customer_sale_id string, customer_sale_date date, client_id bigint, "
          "entity_number bigint, num_cde bigint, ca_ttc decimal(28,2), dat_trn date, dat_rtr date")


def test_regrouping_moves_positive_rows_one_hop(spark):
    jan31, feb2 = D(2024, 1, 31), D(2024, 2, 2)
    staged = df(spark, STAGED, [
        ("A", jan31, 7, 45, None, Decimal("20"), None, None),
        ("A", jan31, 7, 45, None, Decimal("-5"), None, None),
        ("B", feb2, 7, 45, 555, Decimal("50"), jan31, feb2),
    ])
    got = sorted((r.customer_sale_id, r.customer_sale_date, float(r.ca_ttc))
                 for r in documents.regroup_tickets(staged).collect())
    assert got == [("A", jan31, -5.0), ("B", feb2, 20.0), ("B", feb2, 50.0)]


def test_regrouping_takes_the_smallest_id_in_text_order_and_is_not_transitive(spark):
    d1, d2, d3 = D(2024, 5, 1), D(2024, 5, 2), D(2024, 5, 3)
    staged = df(spark, STAGED, [
        ("x~9", d1, 7, 45, 1, Decimal("1"), d1, None),
        ("x~10", d1, 7, 45, 2, Decimal("1"), d1, None),
        ("P", d1, 7, 45, None, Decimal("1"), None, None),
        ("A", d2, 8, 45, None, Decimal("1"), None, None),
        ("B", d3, 8, 45, 3, Decimal("1"), d2, None),
        ("C", d3, 8, 45, 4, Decimal("1"), d3, None),
    ])
    got = sorted((r.customer_sale_id, r.customer_sale_date) for r in
                 documents.regroup_tickets(staged).where(F.col("client_id") == 8).collect())
    # A takes B's old id (not C's), B takes C's, C keeps its own.
    assert got == [("B", d3), ("C", d3), ("C", d3)]
    first = {r.customer_sale_id for r in
             documents.regroup_tickets(staged).where(F.col("client_id") == 7).collect()}
    assert first == {"x~10"}


CLASSIFY = ("customer_sale_id string, customer_sale_date date, client_id bigint, num_cde bigint, "
            "num_bulvte bigint, num_ligcde bigint, top_simulation_cmd int, top_simulation_bve int, "
            "top_appointement_cmd int, top_appointement_bve int, num_ray bigint")


def test_article_with_two_labels_matches_on_codes(spark):
    articles = df(spark, "num_art bigint, num_ray bigint, num_sray bigint, num_typ bigint, "
                         "num_styp bigint, cod_ray bigint, cod_sray bigint, cod_typ bigint, "
                         "cod_styp bigint, num_typart bigint, lib_art string",
                  [(1, 2, 10, 10, 1, 7, 10, 10, 1, 1, "art")])
    labels = df(spark, "niv int, numray bigint, codsray bigint, codtyp bigint, codstyp bigint, "
                       "lib string",
                [(1, 7, None, None, None, "garden"), (1, 7, None, None, None, "GARDEN TOOLS"),
                 (1, 2, None, None, None, "wrong"), (3, 7, 10, 10, None, "saws")])
    h = product_hierarchy(articles, labels)
    rows = sorted((r.num_ray, r.lib_ray, r.lib_typ, r.lib_sray) for r in h.collect())
    assert rows == [(2, "GARDEN TOOLS", "saws", None), (2, "garden", "saws", None)]
    shown = sorted((r.product_department_label, r.product_type_label,
                    r.product_sub_department_label)
                   for r in product_display_labels(h).collect())
    assert shown == [("2 - Garden", "2-10 - 10 - Saws", None),
                     ("2 - Garden Tools", "2-10 - 10 - Saws", None)]


def test_discount_total_repeats_on_each_line_of_the_article(spark):
    lines = df(spark, "num_tic bigint, heu_tic bigint, dat_vte date, num_art bigint, num_ett bigint",
               [(1, 90000, D(2024, 1, 1), 5, 45), (1, 90000, D(2024, 1, 1), 5, 45),
                (1, 90000, D(2024, 1, 1), 6, 45)])
    disc = df(spark, "num_tic bigint, heu_tic bigint, dat_vte date, num_art bigint, "
                     "num_artfils bigint, mnt_rem decimal(18,2)",
              [(1, 90000, D(2024, 1, 1), 5, None, Decimal("2")),
               (1, 90000, D(2024, 1, 1), 99, 5, Decimal("3"))])
    got = sorted((r.num_art, r.mnt_rem) for r in tickets.attach_discounts(lines, disc).collect())
    assert got == [(5, Decimal("5.00")), (5, Decimal("5.00")), (6, None)]


def test_monthly_discounts_count_each_total_once(spark):
    day = D(2024, 1, 9)
    lines = df(spark, "num_tic bigint, heu_tic bigint, dat_vte date, num_art bigint, num_ett bigint, "
                      "num_ray bigint, mnt_ttcdevbu decimal(18,2)",
               [(1, 90000, day, 5, 45, 2, Decimal("10")), (1, 90000, day, 5, 45, 2, Decimal("5")),
                (1, 90000, day, 5, 46, 2, Decimal("8")), (2, 90000, day, 5, 46, 2, Decimal("1"))])
    disc = df(spark, "num_tic bigint, heu_tic bigint, dat_vte date, num_art bigint, "
                     "num_artfils bigint, mnt_rem decimal(18,2)",
              [(1, 90000, day, 5, None, Decimal("2")), (1, 90000, day, 99, 5, Decimal("3")),
               (3, 90000, day, 5, None, Decimal("7"))])
    got = sorted(map(tuple, tickets.monthly_discounts(lines, disc).collect()))
    assert got == [(D(2024, 1, 1), 45, 2, Decimal("15.00"), Decimal("5.00"), 1, 0.25),
                   (D(2024, 1, 1), 46, 2, Decimal("9.00"), Decimal("0.00"), 0, 0.0)]


ITEMS = ("customer_sale_date date, entity_number bigint, client_id bigint, "
         "customer_sale_id string, product_department_number bigint, "
         "product_department_label string, product_sub_department_number bigint, "
         "product_sub_department_label string, product_type_number bigint, "
         "product_type_label string, ca_ttc decimal(28,2), marge decimal(28,2), "
         "ca_ht decimal(28,2), qte decimal(28,2)")


def item(ticket, typ, ca=1, store=45, client=1, ray=1, sray=10, label=True, sray_label=None):
    lab = f"{ray}-{sray} - {typ} - T{typ}" if label else None
    slab = sray_label or f"{ray}-{sray} - S"
    m = Decimal(str(ca))
    return (D(2024, 1, 1), store, client, ticket, ray, f"{ray} - R", sray, slab, typ, lab,
            m, m, m, Decimal("1"))


def test_pairs_skip_unlabelled_types_and_count_distinct_tickets(spark):
    items = df(spark, ITEMS, [item("1", 10), item("1", 20), item("2", 10), item("2", 20),
                              item("3", 10), item("3", 30, label=False)])
    got = {(r.num_type_principal, r.num_type_associe): r.nb_combinaisons
           for r in baskets.item_pairs(items).collect()}
    assert got == {(10, 20): 2, (20, 10): 2}
    support = {r.product_type_number: r.nb_tickets_p
               for r in baskets.item_support(items).collect()}
    assert support == {10: 3, 20: 2, 30: 1}


def test_consequent_revenue_counts_once_per_antecedent_row(spark):
    items = df(spark, ITEMS, [item("1", 10, client=1), item("1", 10, client=2),
                              item("1", 20, ca=7, client=1)])
    pair = [r for r in baskets.item_pairs(items).collect() if r.num_type_principal == 10][0]
    assert (pair.nb_combinaisons, pair.ca_ttc_associe) == (1, Decimal("14.00"))


def test_subdepartment_pairs_need_different_numbers_or_labels(spark):
    # Sub-departments 1-10 and 2-10: same number, different labels.
    items = df(spark, ITEMS, [item("1", 10, ray=1, sray=10), item("1", 20, ray=2, sray=10)])
    assert baskets.pair_counts(items, different=("product_sub_department_number",)).count() == 0
    assert baskets.pair_counts(items, different=("product_sub_department_label",)).count() == 2
    same = df(spark, ITEMS, [item("1", 10, ray=1, sray=10), item("1", 20, ray=1, sray=10)])
    assert baskets.pair_counts(same, different=("product_sub_department_label",)).count() == 0


def test_exact_percentile_thresholds(spark):
    support = df(spark, "mois date, entity_number bigint, product_type_number bigint, "
                        "nb_tickets_p bigint",
                 [(None, s, t, n) for s in (7, 45) for t, n in ((1, 1), (2, 2), (3, 10))])
    one_store = support.where(F.col("entity_number") == 7)
    for q, threshold in ((0.5, 2.0), (0.2, 1.4)):
        kept = baskets.frequent_items(one_store, q).collect()
        assert sorted(r.nb_tickets_p for r in kept) == [2, 10]
        assert {round(r.threshold, 9) for r in kept} == {threshold}
        per_store = baskets.frequent_items(support, q, group=("entity_number",)).collect()
        assert sorted(r.nb_tickets_p for r in per_store) == [2, 2, 10, 10]
        assert {round(r.threshold, 9) for r in per_store} == {threshold}


def test_spread_counts_only_stores_where_the_pair_occurs(spark):
    rows = []
    for i in range(4):
        rows.append(item(f"a{i}", 10, store=7))
        if i < 2:
            rows.append(item(f"a{i}", 20, store=7))
    rows += [item(f"b{i}", 10, store=45) for i in range(6)]
    rows += [item(f"b{i}", 30, store=45) for i in range(6)]
    out = baskets.type_association_spread(df(spark, ITEMS, rows), q=0.0)
    xy = [r for r in out.collect() if (r.num_type_principal, r.num_type_associe) == (10, 20)][0]
    assert xy.nb_tickets_principal == 4
    assert (xy.taux_asso_max, xy.taux_asso_min) == (0.5, 0.5)
    assert (xy.num_mag_taux_asso_max, xy.num_mag_taux_asso_min) == (7, 7)


def test_best_store_tie_goes_to_the_lower_store_number(spark):
    rows = []
    for store in (45, 7):
        rows += [item(f"{store}-{i}", 10, store=store) for i in range(2)]
        rows.append(item(f"{store}-0", 20, store=store))
    rates = baskets.store_association_rates(df(spark, ITEMS, rows), q=0.0)
    best = {r.entity_number: (r.rn_max, r.rn_min) for r in rates.collect()
            if (r.num_type_principal, r.num_type_associe) == (10, 20)}
    assert best == {7: (1, 1), 45: (2, 2)}
    spread = baskets.type_association_spread(df(spark, ITEMS, rows), q=0.0).collect()
    xy = [r for r in spread if (r.num_type_principal, r.num_type_associe) == (10, 20)][0]
    assert (xy.num_mag_taux_asso_max, xy.num_mag_taux_asso_min) == (7, 7)


def test_monthly_rates_rank_stores_within_each_month(spark):
    def in_month(row, month):
        return (D(2024, month, 1), *row[1:])

    # January: store 7 sells the pair in 1 of 2 tickets, store 45 in 1 of 1.  February: store 7 alone, 1 of 1.
    rows = [in_month(item(t, typ, store=store), month) for month, store, t, typ in [
        (1, 7, "a", 10), (1, 7, "a", 20), (1, 7, "b", 10), (1, 45, "c", 10), (1, 45, "c", 20),
        (2, 7, "d", 10), (2, 7, "d", 20)]]
    rates = baskets.monthly_store_association_rates(df(spark, ITEMS, rows), q=0.0).where("num_type_principal = 10")
    got = sorted((r.mois.month, r.entity_number, r.nb_tickets_p, r.taux_asso, r.rn_max, r.rn_min)
                 for r in rates.collect())
    assert got == [(1, 7, 2, 0.5, 2, 1), (1, 45, 1, 1.0, 1, 2), (2, 7, 1, 1.0, 1, 1)]


def test_quarter_hour_labels(spark):
    rows = df(spark, "entity_number bigint, customer_sale_date date, customer_sale_id string, "
                     "heu_tic bigint, ca_ttc decimal(18,2), qte decimal(18,2)",
              [(45, D(2025, 3, 3), f"t{h}", h, Decimal("1"), Decimal("1"))
               for h in (70509, 91500, 95959, 76000, 100000)])
    timed = intraday.timed_tickets(rows, IntradayParams())
    clocks = {r.customer_sale_id: r.heure_ticket for r in timed.collect()}
    assert clocks == {"t70509": "07:05:09", "t91500": "09:15:00", "t95959": "09:59:59",
                      "t76000": None}
    labels = sorted((r.heure_ticket or "") for r in intraday.quarter_hour_kpis(timed).collect())
    assert labels == ["", "7:00", "9:15", "9:45"]


def test_footfall_typing(spark):
    feed = df(spark, "store_id string, date string, time string, zone_name string, "
                     "enters bigint, exits bigint",
              [(" 45", "20240105", "0915", "Entree", 3, 1), ("MAG45", "20240105", "091500", "Entrée", None, 1),
               ("n/a", "20240105", "0915", "Zone SSA", 3, 1), ("12", "20240105", "0915", "Passage", 3, 1),
               ("12", "20240105", "0915", None, 3, 1)])
    got = [(r.entity_number, r.count_date, r.count_time, r.enters)
           for r in conversion.type_footfall(feed).collect()]
    assert sorted(got, key=repr) == sorted([(45, D(2024, 1, 5), 915, 3),
                                            (None, D(2024, 1, 5), 915, None)], key=repr)


def test_prior_year_outside_the_period_is_zero(spark):
    checkouts = df(spark, "dat_vte date, num_ett bigint, num_bu bigint, nbr_pascai bigint",
                   [(D(2023, 1, 5), 45, 1, 10), (D(2022, 1, 6), 45, 1, 99),
                    (D(2024, 1, 4), 45, 1, 12), (D(2024, 1, 4), 45, 2, 50)])
    cal = df(spark, "dat_ref date, dat_decalcalen date",
             [(D(2023, 1, 5), D(2022, 1, 6)), (D(2024, 1, 4), D(2023, 1, 5))])
    daily = conversion.daily_checkouts(checkouts, cal, D(2023, 1, 1), D(2024, 12, 31))
    aligned = conversion.align_prior_year(daily, "dat_vte", "num_ett", "nb_pascai_transf", "n_1")
    got = {r.dat_vte: (r.nb_pascai_transf, r.n_1) for r in aligned.collect()}
    assert got == {D(2023, 1, 5): (10, 0), D(2024, 1, 4): (12, 10)}


def test_conversion_band_edges(spark):
    rows = [(D(2024, 1, d), 45, c, 0) for d, c in ((1, 29), (2, 30), (3, 70), (4, 71))]
    checkouts = df(spark, "dat_vte date, num_ett bigint, nb_pascai_transf bigint, "
                          "nb_pascai_transf_n_1 bigint", rows)
    visitors = df(spark, "count_date date, entity_number bigint, nb_visiteurs bigint, "
                         "nb_visiteurs_n_1 bigint",
                  [(D(2024, 1, d), 45, 100, 0) for d in (1, 2, 3, 4)])
    daily = conversion.daily_conversion(checkouts, visitors, D(2024, 2, 15))
    got = {r.dat_vte.day: (r.nb_pascai_transf_corr, r.tx_transfo) for r in daily.collect()}
    assert got == {1: (None, None), 2: (30, 0.3), 3: (70, 0.7), 4: (None, None)}
    lfl = {r.dat_vte.day: (r.nb_pascai_transf_up, r.nb_pascai_transf_corr_up)
           for r in conversion.like_for_like(daily).collect()}
    assert lfl[2] == (30, None)


def test_month_of_nulls_sums_to_null(spark):
    like = df(spark, "dat_vte date, num_mag bigint, " + ", ".join(
        f"{c} bigint" for c in conversion.MEASURE_COLUMNS),
        [(D(2024, 1, 2), 45, *([1] + [None] * 15))])
    row = conversion.monthly_conversion_mart(like, D(2023, 1, 1), D(2024, 12, 31)).collect()[0]
    assert row.nb_pascai_transf == 1 and row.nb_visiteurs is None


SALE_LINES = ("entity_number bigint, customer_sale_date date, customer_sale_id string, "
              "client_id bigint, flag_sale bigint, product_number bigint, "
              "product_type_number bigint, customer_sale_line_amount_vat_included decimal(18,2), "
              "business_unit_id bigint, entity_type_number bigint, flag_ignore_sale bigint")


def test_equal_lines_of_a_ticket_collapse_and_segments_double_revenue(spark):
    lines = df(spark, SALE_LINES, [(45, D(2024, 3, 5), "t", 7, 1, p, 1, Decimal("10"), 1, 1, 0)
                                   for p in (1, 2)])
    nom = df(spark, "product_number string, product_nomenclature_department_number bigint",
             [("1", 3), ("2", 3)])
    distinct = customers.distinct_sale_lines(lines, nom, D(2023, 1, 1), D(2024, 12, 31))
    assert distinct.count() == 1
    snaps = df(spark, "num_cli bigint, date_histo date, top_pro_avere bigint, "
                      "top_suspicion_pro bigint", [(7, D(2024, 3, 1), 1, None)])
    accounts = df(spark, "idclient_ens string, ape string", [("7", " BUILDING"), ("7", " AUTO")])
    codes = df(spark, "ape_code string", [("BUILDING ",)])
    pro = customers.professional_segments(snaps, accounts, codes)
    assert sorted(r.typ_cli for r in pro.collect()) == ["2 - Pros habitat", "3 - Autres pros"]
    life = df(spark, "date_histo date, client_id bigint, top_nouveau int", [])
    seg = customers.segment_tickets(distinct, pro, life).collect()[0]
    assert (seg.ca_ttc, seg.typ_cli, seg.cpt_tic) == (Decimal("20.00"), "3 - Autres pros", 1)


def test_professional_flags(spark):
    snaps = df(spark, "num_cli bigint, date_histo date, top_pro_avere bigint, "
                      "top_suspicion_pro bigint",
               [(1, D(2024, 1, 1), 1, None), (2, D(2024, 1, 1), 0, 1),
                (3, D(2024, 1, 1), 0, 0), (4, D(2024, 1, 1), 0, None)])
    accounts = df(spark, "idclient_ens string, ape string", [("1", "BUILDING"), ("x", "BUILDING")])
    codes = df(spark, "ape_code string", [("BUILDING",)])
    got = {r.num_cli: (r.typ_pro, r.typ_cli)
           for r in customers.professional_segments(snaps, accounts, codes).collect()}
    assert got == {1: ("2 - Déclaré & suspectés", "2 - Pros habitat"),
                   2: ("2 - Déclaré & suspectés", "3 - Autres pros"),
                   3: ("1 - Particuliers", "1 - Particuliers"), 4: (None, None)}


def test_lifecycle_shifts_back_one_month(spark):
    segs = df(spark, "num_foy bigint, date_histo date, meta_segmentation string",
              [(10, D(2024, 3, 1), "NOUVEAUX"), (12, D(2024, 3, 1), "NON_IDENTIFIES"),
               (14, D(2022, 12, 1), "ACTIFS_N-1")])
    members = df(spark, "num_cliphy bigint, num_foy bigint, num_bu bigint, cod_sta bigint",
                 [(10, 10, 1, 1), (11, 10, 1, 1), (12, 12, 1, 0)])
    got = sorted((r.date_histo, r.client_id, r.top_nouveau)
                 for r in customers.lifecycle_segments(segs, members, D(2023, 1, 1)).collect())
    assert got == [(D(2024, 2, 1), -1, -1), (D(2024, 2, 1), 10, 1), (D(2024, 2, 1), 11, 1)]


@pytest.mark.parametrize("n", [0, 50, 5000])
def test_approximate_customers_within_five_percent(spark, n):
    rows = [(45, D(2024, 1, 2), f"t{i}", i, None, None, None, Decimal("1"), 1, 1)
            for i in range(n)] + [(45, D(2024, 1, 3), "anon", None, None, None, None,
                                   Decimal("1"), 1, 1)]
    tickets_df = df(spark, "entity_number bigint, customer_sale_date date, customer_sale_id string, "
                           "client_id bigint, typ_pro string, typ_cli string, top_nouveau int, "
                           "ca_ttc decimal(28,2), cpt_tic int, nb_rayons bigint", rows)
    got = customers.store_month_customers_approx(tickets_df).collect()[0].nb_clients_approx
    assert abs(got - n) <= 0.05 * n
