"""Frequent sets of product types against a count of every subset."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from storemix.operators import itemsets
from tests.test_rules import ITEMS, item


def subsets(tickets: dict[str, set[int]], share: Fraction) -> dict:
    """Support and lift of every frequent set, by counting all subsets of every ticket."""
    held = Counter(s for types in tickets.values() for k in range(1, len(types) + 1)
                   for s in combinations(sorted(f"1-10-{t}" for t in types), k))
    n, out = len(tickets), {}
    for types, count in held.items():
        if len(types) > 1 and count >= share * n:
            lift = count / n
            for t in types:
                lift /= held[t,] / n
            out[" + ".join(types)] = (len(types), count, count / n, lift)
    return out


@pytest.mark.parametrize("share", [Fraction(1, 200), Fraction(1, 10), Fraction(1, 4)])
def test_sets_equal_a_count_of_all_subsets(spark, share):
    rng = random.Random(5)
    bundle = {2, 10, 30, 31, 32}  # five types that are often bought as a whole
    tickets = {f"t{i}": (bundle if i % 4 == 0 else set()) | {rng.choice([2, 10, 30, 40, 50, 60]) for _ in range(rng.randrange(1, 5))}
               for i in range(90)}
    rows = [item(t, typ) for t, types in tickets.items() for typ in types]
    # A repeated line, another label and a line without ticket change nothing.
    rows += [rows[0], item("t0", 2, label=False), item(None, 2), item(None, 10)]
    got = {r.types: (r.nb_types, r.nb_tickets, r.support, pytest.approx(r.lift))
           for r in itemsets.frequent_type_sets(spark.createDataFrame(rows, ITEMS), share).collect()}
    assert got == subsets(tickets, share) and max(size for size, *_ in got.values()) >= 5


def test_no_tickets_give_no_sets(spark):
    assert itemsets.frequent_type_sets(spark.createDataFrame([item(None, 2)], ITEMS)).collect() == []
