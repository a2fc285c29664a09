"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from storemix.llm import spelling
from tests.llm.helpers import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), n, len(near[w]), form[w] and counts[form[w]]) for w, n in counts.items())


def made_up_words(seed, letters, lengths, count):
    """Words over few letters, so that many are near each other, some far more frequent than others."""
    rng = random.Random(seed)
    return Counter({"".join(rng.choice(letters) for _ in range(rng.choice(lengths))): rng.choice([2, 3, 25, 30, 300]) for _ in range(count)})


@pytest.mark.parametrize("counts", [
    made_up_words(1, "ab", [7, 8], 250), made_up_words(2, "aéÿz", [7, 8, 9], 600),
    # Words around the length from which halves are compared.
    made_up_words(3, "ab", [7], 20) + Counter({"x" * k + y: n for k in (99, 100, 101, 102, 103, 300)
                                               for y, n in (("", 2), ("y", 2), ("z", 40), ("yy", 3))}),
    Counter({"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaab": 20, "aaaaaaabb": 200, "baaaaaaabb": 2000, "caaaaaaabb": 20_000}),
], ids=["two letters", "accents", "long words", "chain of forms"])
def test_groups_equal_all_pairs(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr("word", "explode(sequence(1, n)) as copy")
    assert sorted(map(tuple, spelling.spelling_groups(words).collect()), key=repr) == sorted(expected(counts), key=repr)


def test_words_are_runs_of_letters(spark):
    docs = documents(spark, ["It's Éa-ÉA_x9yĀz  ", None, "", "  ", "STRASSE×ß"]).selectExpr("*", "1 as word", "2 as n")
    assert sorted(map(tuple, spelling.words_of(docs).collect())) == sorted(
        [(0, w) for w in ("it", "s", "Éa", "Éa", "x", "y", "z")] + [(4, "strasse×ß")])


def test_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([(None,), ("",), ("single",), ("lonelyword",)], "word string")).collect() == []
