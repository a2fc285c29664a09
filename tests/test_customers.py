"""The appointment funnel and the retention cohorts on made-up customers."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as M
from statistics import median

from storemix.operators import appointments, cohorts, customer_counts, next_purchases, order_status
from tests.test_rules import ITEMS, KEYED, item, keyed_row

D = dt.date
APPOINTMENTS = ("appointment_id bigint, customer_group_number bigint, appointment_begin_date date, "
                "calendar_sub_type string, appointment_canceled_flag bigint, appointment_status string")
KINDS = "nom_du_rdv string, numrayon bigint"
ORDERS = ("num_trn bigint, num_ligtrn bigint, num_art bigint, num_ray bigint, num_rgrpcli bigint, num_ett bigint, "
          "dat_trn date, cod_offori string")
TILL = "num_ett bigint, num_cde bigint, num_art bigint, num_ligcde bigint, num_rgrpcli bigint, mnt_ttcdevbu decimal(18,2)"


def test_orders_go_to_the_latest_earlier_appointment(spark):
    day = D(2024, 1, 31)
    after = lambda n: day + dt.timedelta(n)
    made = [(1, 7, day, "kitchen", 0, "Venu"), (1, 7, day, "kitchen", 0, "Venu"), (2, 7, day, "kitchen", 0, None),
            (3, 7, after(1), "kitchen", 0, "Venu"), (4, 7, after(2), "kitchen", 1, "Venu"), (5, 8, day, "kitchen", 0, "Venu"),
            (6, None, day, "kitchen", 0, "Venu"), (7, 9, day, "unknown", 0, "Venu"), (8, 7, day, "bath", 0, "venu")]
    orders = [(10, 0, 5, 3, 7, 45, day, "SIM"), (10, 0, 5, 3, 7, 45, day, "SIM"), (10, 1, 6, 3, 7, 45, after(40), None),
              (11, 0, 5, 3, 7, 45, after(181), None),      # 180 days after appointment 3
              (12, 0, 5, 3, 8, 45, after(181), None),      # a day too late
              (13, 0, 5, 3, 8, 45, after(180), None), (14, 0, 5, 3, 8, 45, after(-1), None),
              (15, 0, 5, 4, 7, 45, day, None), (16, 0, 5, 3, None, 45, day, None)]
    till = [(45, 10, 5, 1, 7, M(100)), (45, 10, 5, 1, 7, M(100)), (45, 10, 6, 2, 7, M(-30)), (45, 10, 6, 1, 7, M(9)),
            (45, 12, 5, 1, 8, M(999)), (45, 13, 5, 1, 8, None), (45, 11, 5, 1, 7, M(1)), (45, 16, 5, 1, None, M(999))]
    got = appointments.appointment_sales_funnel(
        spark.createDataFrame(made, APPOINTMENTS), spark.createDataFrame([("kitchen", 3), ("bath", 4)], KINDS),
        spark.createDataFrame(orders, ORDERS), spark.createDataFrame(till, TILL))
    # January: appointment 1 gets order 10, appointment 5 order 13.  February: appointment 3 gets order 11.
    assert sorted(map(tuple, got.collect())) == [
        (D(2024, 1, 1), 3, 4, 3, 2, 2, 1, M(170)), (D(2024, 1, 1), 4, 1, 0, 0, 0, 0, M(0)),
        (D(2024, 2, 1), 3, 2, 1, 1, 1, 0, M(1))]


def test_matches_equal_a_search_of_all_appointments(spark):
    rng = random.Random(3)
    some_day = lambda: D(2023, 1, 1) + dt.timedelta(rng.randrange(700))
    visits = [(i, rng.randrange(3), some_day(), rng.randrange(2)) for i in range(60)]
    days = sorted({(rng.randrange(3), rng.randrange(2), some_day()) for _ in range(150)})
    got = appointments.latest_appointments(
        spark.createDataFrame(days, "num_rgrpcli bigint, num_ray bigint, dat_trn date"),
        spark.createDataFrame(visits, "appointment_id bigint, customer_group_number bigint, appointment_begin_date date, "
                                      "numrayon bigint"), 180)
    want = []
    for customer, ray, day in days:
        near = [(-v[2].toordinal(), v[0]) for v in visits if (v[1], v[3]) == (customer, ray) and 0 <= (day - v[2]).days <= 180]
        want += [(customer, ray, day, min(near)[1])] if near else []
    assert sorted(map(tuple, got.collect())) == want


def test_cohorts_keep_silent_months(spark):
    def buys(ticket, client, day, amount, store=45):
        return keyed_row(ticket, amount, 1, client=client, day=day, store=store)

    lines = [buys("a", 7, D(2024, 1, 5), 10, store=50), buys("b", 7, D(2024, 1, 5), 5), buys("c", 7, D(2024, 3, 9), 20, store=60),
             buys("d", 8, D(2024, 1, 31), 4), buys("e", 8, D(2024, 1, 2), -4), buys("e", 8, D(2024, 1, 2), 3),  # a refund
             buys("f", 9, D(2024, 2, 1), 0), buys("g", None, D(2024, 5, 1), 9), buys(None, 9, D(2024, 5, 1), 9),
             buys("h", 9, D(2024, 6, 1), None)]
    got = cohorts.customer_retention_cohorts(spark.createDataFrame(lines, KEYED))
    january, february = D(2024, 1, 1), D(2024, 2, 1)
    assert sorted(map(tuple, got.collect())) == [
        (january, 45, 0, 2, 2, 3, M(19), 1.0), (january, 45, 1, 2, 0, 0, M(0), 0.0), (january, 45, 2, 2, 1, 1, M(20), 0.5),
        (february, 45, 0, 1, 1, 1, M(0), 1.0), (february, 45, 1, 1, 0, 0, M(0), 0.0)]


def test_customers_of_a_span_are_counted_once(spark):
    """Customers 0-2999 come to store 45 in January and April; half of them also to store 50 in February."""
    sales = [(45, D(2024, 1, 5), range(3000)), (45, D(2024, 4, 9), range(2000, 4000)), (50, D(2024, 2, 29), range(0, 3000, 2)),
             (60, D(2023, 12, 31), range(5))]
    lines = [(store, day, c, 1, 1) for store, day, clients in sales for c in clients]
    lines += [(45, D(2024, 1, 5), None, 1, 1), (45, D(2024, 1, 5), 9999, 2, 1), (45, D(2024, 1, 5), 7, 1, 1)]
    period = D(2024, 1, 1), D(2024, 4, 30)
    got = customer_counts.customers_of_any_period(customer_counts.store_day_summaries(spark.createDataFrame(
        lines, "num_ett long, dat_vte date, num_rgrpcli long, num_bu long, num_typett long"), *period), *period)
    found = {(r.debut.month, r.fin.month, r.num_ett): r.nb_clients for r in got.collect()}
    seen = {}
    for first in range(1, 5):
        for last in range(first, 5):
            for store in (45, 50, None):
                held = {c for s, day, clients in sales[:3] if store in (s, None) and first <= day.month <= last for c in clients}
                if held:
                    seen[first, last, store] = len(held)
    assert found.keys() == seen.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in seen.items())
    assert {r.fin for r in got.where("debut = '2024-02-01'").collect()} == {D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30)}


def test_next_purchases_equal_a_search_of_all_days(spark):
    rng = random.Random(9)
    bought = defaultdict(set)
    for _ in range(700):
        bought[rng.randrange(25), rng.choice([10, 20, 30, 40, 50])].add(D(2023, 12, 1) + dt.timedelta(rng.randrange(500)))
    rows = [(day, *item(f"{c}-{day}", typ, client=c)[1:]) for (c, typ), days in bought.items() for day in days]
    # Returns, strangers and repeats change nothing.
    rows += [rows[0], (*item("x", 10, client=None),), (*item("y", 60, client=1)[:-1], M(-1))]
    want = []
    for a in (10, 20, 30, 40, 50):
        pairs = []
        for b in {10, 20, 30, 40, 50} - {a}:
            gaps = [min((n for n in ((y - x).days for x in bought[c, a] for y in bought[c, b]) if 1 <= n <= 180), default=None)
                    for c in range(25)]
            gaps = [g for g in gaps if g]
            pairs.append((-len(gaps), b, median(gaps)))
        buyers = sum(bool(bought[c, a]) for c in range(25))
        want += [(1, 10, a, 1, 10, b, buyers, -n, -n / buyers, gap, rn) for rn, (n, b, gap) in enumerate(sorted(pairs)[:3], 1)]
    got = next_purchases.next_type_purchases(spark.createDataFrame(rows, ITEMS), k=3)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_order_status_follows_payments_and_refunds(spark):
    """Order 1 is paid in part and has a repeated line, 2 was refunded, 3 is paid, 4 has no customer."""
    day = D(2024, 3, 1)
    orders = [(1, 0, 5, 7, 45, day, None), (1, 0, 5, 7, 45, day, None), (1, 1, 6, 7, 45, D(2024, 2, 9), D(2024, 3, 8)),
              (2, 0, 5, 7, 45, day, day), (3, 0, 5, 8, 45, day, day), (4, 0, 5, None, 45, day, day)]
    till = [(45, 1, 5, 1, 7, M(10), D(2024, 3, 4)), (45, 1, 5, 1, 7, M(10), D(2024, 3, 5)), (50, 1, 6, 2, 7, M(9), day),
            (45, 2, 5, 1, 7, M(10), day), (45, 2, 5, 1, 7, M(-10), D(2024, 3, 9)), (45, 3, 5, 1, 8, M(3), day), (45, 3, 5, 1, 8, None, day),
            (45, 4, 5, 1, None, M(3), day)]
    got = order_status.customer_order_status(
        spark.createDataFrame(orders, "num_trn long, num_ligtrn long, num_art long, num_rgrpcli long, num_ett_tic long, dat_trn date, dat_rtr date"),
        spark.createDataFrame(till, TILL + ", dat_vte date"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 7, D(2024, 2, 9), D(2024, 3, 8), 2, 1, M(20), D(2024, 3, 4), "partielle"),
        (2, 7, day, day, 1, 0, M(0), day, "ouverte"), (3, 8, day, day, 1, 1, M(3), day, "payée")]
