"""Worked examples: a few made-up rows each, with results worked out by hand from the business rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as M

from storemix.config import LineScope, association_scope, intraday_scope, marts_v1, marts_v2
from storemix.operators import baskets, conversion, customers, documents, tickets
from tests.test_rules import ITEMS, KEYED, item, keyed_row

D = dt.date


def values(rows, *names):
    return sorted((tuple(r[n] for n in names) for r in rows.collect()), key=repr)


def test_lines_of_one_article_are_summed(spark):
    lines = spark.createDataFrame([keyed_row("T", 10, 1, art=5), keyed_row("T", -4, 1, art=5), keyed_row("T", 7, 1, art=6),
                                   keyed_row("T", 1, 1, art=5, cde=9, lig=1), keyed_row("U", None, 1, art=5)], KEYED)
    got = values(documents.ticket_article_totals(lines), "customer_sale_id_origin", "num_art", "num_cde", "ca_ttc", "qte")
    assert got == sorted([("T", 5, None, M(6), M(2)), ("T", 6, None, M(7), M(1)), ("T", 5, 9, M(1), M(1)),
                          ("U", 5, None, None, M(1))], key=repr)


def test_kept_appointments_by_department(spark):
    day = D(2024, 3, 1)
    rows = [(7, day, "kitchen", 0, "Venu"), (7, day, "kitchen", 0, None), (8, day, "kitchen", 1, "Venu"),
            (9, day, "kitchen", None, "Venu"), (9, day, "kitchen", 0, "Absent"), (None, day, "kitchen", 0, "Venu"),
            (9, day, "garden", 0, "Venu"), (9, day, "unknown", 0, "Venu")]
    made = spark.createDataFrame(rows, "customer_group_number bigint, appointment_begin_date date, calendar_sub_type string, "
                                       "appointment_canceled_flag int, appointment_status string")
    kinds = spark.createDataFrame([("kitchen", 3), ("garden", 4), ("garden", 5)], "nom_du_rdv string, numrayon bigint")
    got = values(documents.attended_appointments(made, kinds), "customer_group_number", "numrayon")
    assert got == [(7, 3), (9, 4), (9, 5)]


SLIPS = ("num_trn bigint, num_art bigint, num_ray bigint, num_rgrpcli bigint, num_ett bigint, dat_trn date, "
         "cod_offori string")
ATTENDED = "customer_group_number bigint, appointment_begin_date date, numrayon bigint"


def test_slips_and_orders_are_attached_to_ticket_rows(spark):
    day = D(2024, 1, 5)
    attended = spark.createDataFrame([(7, D(2024, 1, 1), 1)], ATTENDED)
    slips = documents.attribute_sales_slips(spark.createDataFrame(
        [(500, 5, 1, 7, 45, day, "SIM"), (500, 6, 2, 7, 45, day, "SIM"), (500, 7, 1, 7, 45, day, None)], SLIPS), attended)
    assert values(slips, "num_art_bve", "top_simulation_bve", "top_appointement_bve", "top_only_appointement_bve") == [
        (5, 1, 1, 1), (6, 1, 0, 0), (7, 0, 0, 1)]
    orders = documents.attribute_orders(spark.createDataFrame(
        [(99, 0, 5, 1, 7, 45, day, D(2024, 1, 9), None)],
        "num_trn bigint, num_ligtrn bigint, num_art bigint, num_ray bigint, num_rgrpcli bigint, num_ett bigint, "
        "dat_trn date, dat_rtr date, cod_offori string"), attended)
    lines = spark.createDataFrame([
        keyed_row("order", 1, 1, art=5, cde=99, lig=1), keyed_row("other line", 1, 1, art=5, cde=99, lig=2),
        keyed_row("slip", 1, 1, art=5, bve=500), keyed_row("later", 1, 1, art=5, bve=500, day=D(2024, 1, 6))], KEYED)
    linked = documents.link_sales_documents(documents.ticket_article_totals(lines), orders, slips)
    assert values(linked, "customer_sale_id", "num_trn", "dat_rtr", "top_appointement_cmd", "num_bve", "top_simulation_bve") == [
        ("later", None, None, None, None, None), ("order", 99, D(2024, 1, 9), 0, None, None),
        ("other line", None, None, None, None, None), ("slip", None, None, None, 500, 1)]


def staged_rows(spark):
    """January: ticket A buys boards with cutting and paint, B orders from a quote, C is a refund of paint."""
    day = D(2024, 1, 5)
    schema = ("customer_sale_id string, customer_sale_id_origin string, client_id bigint, num_cde bigint, num_bulvte bigint, "
              "num_ligcde bigint, customer_sale_date date, entity_number bigint, num_art bigint, num_ray bigint, "
              "num_sray bigint, num_typ bigint, ca_ttc decimal(28,2), ca_ht decimal(28,2), marge decimal(28,2), "
              "qte decimal(28,2), num_trn bigint, dat_trn date, dat_rtr date, top_simulation_cmd int, "
              "top_appointement_cmd int, num_bve bigint, top_simulation_bve int, top_appointement_bve int")

    def row(ticket, art, ray, sray, typ, amount, order=None):
        quoted = None if order is None else 1
        return (ticket, ticket, 7, order, 0, quoted, day, 45, art, ray, sray, typ, M(amount), M(amount), M(1), M(1),
                order, order and day, None, quoted, order and 0, None, None, None)

    return spark.createDataFrame([row("A", 1, 2, 10, 10, 30), row("A", 2, 2, 30, 10, 5), row("A", 3, 4, 10, 10, 15),
                                  row("B", 1, 2, 10, 10, 100, order=99), row("B", 3, 4, 10, 10, 20),
                                  row("C", 3, 4, 10, 10, -15)], schema)


def test_basket_reports(spark):
    """Type 10 is bought with 20 in three tickets and with 30 in one."""
    rows = [item(t, typ, ca=typ) for t, typ in [("1", 10), ("1", 20), ("2", 10), ("2", 20), ("3", 10), ("3", 20), ("3", 30), ("4", 40)]]
    lines = spark.createDataFrame([*rows, rows[0]], ITEMS)
    items = baskets.basket_items(lines)
    assert items.count() == 8 and values(items.where("customer_sale_id = '1'"), "product_type_number", "ca_ttc", "qte") == [
        (10, M(20), M(2)), (20, M(20), M(1))]
    names = ("num_type_principal", "num_type_associe", "nb_combinaisons", "nb_tickets_principal", "rn")
    best = [(10, 20, 3, 3, 1), (20, 10, 3, 3, 1), (30, 10, 1, 1, 1)]
    assert values(baskets.top_associations(items, k=1), *names) == best
    # Half of the four types have a support of at most 2, so types 30 and 40 are no antecedents.
    assert values(baskets.monthly_associations(items, k=1), "mois", *names) == [(D(2024, 1, 1), *b) for b in best[:2]]


def test_subdepartment_spreads(spark):
    rows = [item("1", 10, sray=10), item("1", 20, sray=20), item("1", 30, sray=20), item("2", 10, sray=10)]
    items = spark.createDataFrame(rows, ITEMS)
    types = [r.asDict() for r in baskets.subdepartment_type_spread(items, q=0.0).collect()]
    number = baskets.out_name("product_sub_department_number", "principal")
    assert sorted((t[number], t["num_type_associe"], t["taux_asso_max"]) for t in types) == [(10, 20, 0.5), (10, 30, 0.5), (20, 10, 1.0)]
    other = baskets.out_name("product_sub_department_number", "associe")
    assert values(baskets.subdepartment_spread(items, q=0.0), number, other, "nb_combinaisons") == [(10, 20, 1), (20, 10, 1)]


def test_threshold_of_a_small_group_is_exact(spark):
    support = spark.createDataFrame([(7, 1), (7, 2), (7, 10), (8, 3)], "entity_number bigint, nb_tickets_p bigint")
    got = baskets.frequent_items_approx(support, 0.2, group=("entity_number",)).collect()
    assert sorted((r.entity_number, r.nb_tickets_p) for r in got) == [(7, 2), (7, 10), (8, 3)]


def test_daily_visitors(spark):
    """A day that the calendar lists twice counts twice."""
    day, prior = D(2024, 3, 5), D(2023, 3, 7)
    feed = spark.createDataFrame([(45, day, 3), (45, day, None), (45, day, 3), (None, day, 2), (45, D(2022, 1, 1), 9)],
                                 "entity_number bigint, count_date date, enters bigint")
    calendar = spark.createDataFrame([(day, prior), (day, prior)], "dat_ref date, dat_decalcalen date")
    got = values(conversion.daily_visitors(feed, calendar, D(2023, 1, 1), D(2024, 12, 31)),
                 "count_date", "date_n_1", "entity_number", "nb_visiteurs")
    assert got == [(day, prior, 45, 12), (day, prior, None, 4)]


def test_hierarchy_follows_a_changed_catalogue(spark):
    """A second call in the same session reads the new articles."""
    scope = LineScope("one day", D(2024, 1, 1), D(2024, 12, 31), transaction_types=(1,), article_filter=True)
    kinds = {"dat_vte": "date"}
    columns = ", ".join(f"{c} {kinds.get(c, 'bigint')}" for c in tickets.LINE_COLUMNS)
    line = {c: 1 for c in tickets.LINE_COLUMNS} | {"dat_vte": D(2024, 3, 1)}
    lines = spark.createDataFrame([tuple(line.values())], columns)
    for articles, count in (([(1, 2, 10, 10, 1, 0)], 1), ([(9, 2, 10, 10, 1, 0)], 0)):
        found = spark.createDataFrame(articles, "num_art bigint, " + ", ".join(f"{c} bigint" for c in tickets.HIERARCHY_NUMBERS))
        assert tickets.eligible_lines(lines, found, scope).count() == count


def test_store_attractiveness(spark):
    """A new private customer buys in two departments, a returning trade customer in one, a stranger in one."""
    rows = [(45, D(2024, 3, 5), "a", 1, "1 - Particuliers", "1 - Particuliers", 1, M(50), 1, 2),
            (45, D(2024, 3, 6), "b", 2, "2 - Pros", "2 - Pros habitat", 0, M(30), 1, 1),
            (45, D(2024, 3, 7), "c", None, None, None, None, M(20), 1, 1)]
    tickets = spark.createDataFrame(rows, "entity_number bigint, customer_sale_date date, customer_sale_id string, "
                                          "client_id bigint, typ_pro string, typ_cli string, top_nouveau int, "
                                          "ca_ttc decimal(28,2), cpt_tic int, nb_rayons bigint")
    [got] = customers.store_attractiveness_mart(tickets).collect()
    assert got.asDict() == {
        "mois": D(2024, 3, 1), "entity_number": 45, "nb_clients": 2, "nb_tickets_clients": 2, "nb_tickets": 3,
        "nb_tickets_multi_rayon": 1, "nb_rayon_tickets": 4, "nb_tickets_id": 2, "nb_tickets_non_id": 1, "ca_non_id": M(20),
        "nb_tickets_nouveaux": 1, "nb_tickets_anciens": 1, "nb_tickets_parts": 1, "nb_tickets_pros": 1,
        "nb_tickets_autres_pros": 0, "ca_parts": M(50), "ca_pros": M(30), "ca_autres_pros": M(0),
        "nb_tickets_parts_nouveaux": 1, "nb_tickets_pros_nouveaux": 0, "nb_tickets_parts_anciens": 0,
        "nb_tickets_pros_anciens": 1}


def test_ranks_join_the_labels_of_a_type_and_part_the_departments_of_a_number(spark):
    """Type 10 has two labels in department 1, and department 4 has a type 10 of its own."""
    def labelled(row, label):
        return (*row[:9], label, *row[10:])

    rows = [labelled(item("a", 10, store=7), "plain"), labelled(item("a", 10, store=7), "Plain wood"), item("a", 20, store=7),
            item("b", 10, store=45), item("b", 20, store=45), item("c", 10, store=45),
            item("d", 10, ray=4, store=45), item("d", 20, store=45)]
    rates = baskets.store_association_rates(spark.createDataFrame(rows, ITEMS), q=0.0).where("num_type_associe = 20")
    got = values(rates, "num_rayon_principal", "entity_number", "type_principal", "taux_asso", "rn_max", "rn_min")
    assert got == sorted([(1, 7, "Plain wood", 1.0, 1, 2), (1, 7, "plain", 1.0, 2, 3), (1, 45, "1-10 - 10 - T10", 0.5, 3, 1),
                          (4, 45, "4-10 - 10 - T10", 1.0, 1, 1)], key=repr)
    assert len(rates.columns) == 18


def test_scopes_of_till_lines(spark):
    """Each line differs from a plain sale of 3 March 2025 in one column, which some scopes do not accept."""
    plain = {c: 1 for c in tickets.LINE_COLUMNS} | {"dat_vte": D(2025, 3, 3), "num_art": 5, "num_ett": 45}
    changes = {"plain": {}, "last year": {"dat_vte": D(2024, 12, 31)}, "before the marts": {"dat_vte": D(2021, 12, 31)},
               "after the run": {"dat_vte": D(2025, 3, 21)}, "other unit": {"num_bu": 2}, "other store type": {"num_typett": None},
               "ten types only": {"num_typtrn": 54, "dat_vte": D(2024, 5, 1)}, "no sale": {"num_typtrn": 3},
               "left-out store": {"num_ett": 380}, "service": {"num_art": 9}, "no kind": {"num_art": 8},
               "unknown article": {"num_art": 99}, "first department": {"num_art": 6}}
    kinds = {"dat_vte": "date"}
    lines = spark.createDataFrame([tuple((plain | change | {"num_tic": i}).values()) for i, change in enumerate(changes.values())],
                                  ", ".join(f"{c} {kinds.get(c, 'bigint')}" for c in tickets.LINE_COLUMNS))
    articles = spark.createDataFrame([(5, 2, 10, 10, 1, 0), (6, 1, 10, 10, 1, 0), (8, 2, 10, 10, 1, None), (9, 2, 10, 10, 1, 9)],
                                     "num_art bigint, " + ", ".join(f"{c} bigint" for c in tickets.HIERARCHY_NUMBERS))
    names = list(changes)
    kept = lambda scope: {names[r.num_tic] for r in tickets.eligible_lines(lines, articles, scope).collect()}
    run = D(2025, 3, 20)
    marts = {"plain", "last year", "ten types only", "first department"}
    assert kept(marts_v1(run)) == marts
    assert kept(marts_v2(run)) == marts | {"service", "no kind", "unknown article"}
    assert kept(association_scope()) == {"last year"}
    assert kept(intraday_scope()) == {"plain", "left-out store"}


def test_discounted_items_keep_every_column(spark):
    """A discount total stands on both lines of its article, so the item has it twice."""
    rows = [(*item("1", 10), M(3)), (*item("1", 10), M(3)), (*item("1", 20), None)]
    got = baskets.basket_items(spark.createDataFrame(rows, ITEMS + ", mnt_rem decimal(28,2)"), also=["mnt_rem"])
    assert values(got, "product_type_number", "ca_ttc", "mnt_rem") == [(10, M(2), M(6)), (20, M(1), None)]
    assert got.columns == [*baskets.BASKET_KEYS, "ca_ttc", "marge", "ca_ht", "qte", "mnt_rem"]
