"""The similarity join against a comparison of all pairs."""

import random

import pytest

from storemix.llm import shingles
from storemix.llm.graphs import connected_components
from tests.llm.helpers import documents, save_documents


def grams(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets, parent = [grams(t) for t in texts], list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    return [(i, len(sets[i]), parent[i]) for i in range(len(texts))]


def near_copies(seed, families, copies, size, changes):
    """Made-up texts: families of copies in which some words differ."""
    rng = random.Random(seed)
    out = []
    for f in range(families):
        base = [f"w{rng.randrange(10_000)}" for _ in range(size)]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(changes + 1)):
                words[rng.randrange(size)] = f"x{rng.randrange(10_000)}"
            out.append(" ".join(words))
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("texts", [
    near_copies(1, 12, 3, 40, 3) + [None, "", " \n", "One two", "one TWO", "a b c d e f g h", "a b c d e f g h i"],
    near_copies(2, 2, 60, 60, 4),
    # A passage that all documents share takes up half of each, and of some nearly all.
    [f"{' '.join(f'p{k}' for k in range(40))} {t}" for t in near_copies(3, 50, 1, 40, 0) + near_copies(4, 40, 1, 8, 0)],
], ids=["small groups and odd texts", "large groups", "shared passage"])
def test_components_equal_all_pairs(spark, tmp_path, texts):
    rows = shingles.document_components(spark, save_documents(documents(spark, texts), tmp_path)).collect()
    assert sorted(map(tuple, rows)) == expected(texts)


def test_candidates_without_a_round_are_compared_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shingles, "PIVOT_ROUNDS", 0)
    monkeypatch.setattr(shingles, "BLOCK", 20)
    texts = near_copies(5, 2, 40, 60, 4)
    rows = shingles.document_components(spark, save_documents(documents(spark, texts), tmp_path)).collect()
    assert sorted(map(tuple, rows)) == expected(texts)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    docs = documents(spark, [text, text + " end", "other words stand here now", None, None, text],
                     ids=[7, 3, 5, 8, None, None]).selectExpr("*", "1 as n", "2 as token", "3 as a")
    assert sorted((r.doc_id or 0) for r in shingles.drop_near_copies(docs).collect()) == [0, 0, 3, 5, 8]
    assert shingles.drop_near_copies(docs.limit(0)).count() == 0


def test_components_of_paths(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(5, 9), (9, 7), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 20 for i in range(20, 41)} | {5: 5, 7: 5, 9: 5}


def test_repeated_sets_keep_their_buckets(spark):
    sets = spark.createDataFrame([(doc, 40, list(range(40))) for doc in range(20)], "doc long, n long, tokens array<long>")
    once, twice = (set(map(tuple, shingles.frequent_buckets(s).collect())) for s in (sets, sets.union(sets)))
    assert once and once == twice


def test_sets_stay_in_place_when_pairs_are_verified(spark):
    sets = shingles.stored_sets(documents(spark, near_copies(6, 3, 2, 30, 1)))
    pairs = spark.createDataFrame([(0, 1), (2, 5)], "a long, b long")
    plan = shingles.verified(pairs, sets)._jdf.queryExecution().executedPlan().toString()
    # The pairs move to the sets of their first documents, then on to those of the second.
    assert plan.count("Exchange hashpartitioning") == 2 and "BroadcastExchange" not in plan
