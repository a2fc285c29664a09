"""Recurring lines leave every document but their first."""

import random

from storemix.llm import lines
from tests.llm.helpers import documents, save_documents

OWN = [" ".join(f"own{d}word{k}" for k in "abcdefghijkl") for d in "pqrstuv"]
NOTICE = "page 12 of this long notice was printed for all readers on 2024-01-05 by us"
PASSAGE = " ".join(f"shared{k}" for k in "abcdefghijklmnopqrstuvwxyz" * 2)


def texts(rows):
    return {r.doc_id: r.text for r in rows}


def test_first_document_keeps_the_line(spark, tmp_path):
    later = NOTICE.replace("12", "7").replace("2024-01-05", "2025-11-30")
    docs = documents(spark, [f"{OWN[0]}\n{NOTICE}", f"{later}\n{OWN[1]}", f"{PASSAGE}\n{OWN[2]}",
                             f"{OWN[3]}\n{PASSAGE}\n{later}", OWN[4], None, "", "short line\nshort line", "short line"])
    got = texts(lines.deduplicated_lines(spark, save_documents(docs, tmp_path)).collect())
    assert got == {0: f"{OWN[0]}\n{NOTICE}", 1: OWN[1], 2: f"{PASSAGE}\n{OWN[2]}", 3: OWN[3], 4: OWN[4], 5: None,
                   6: "", 7: "short line\nshort line", 8: "short line"}


def test_line_close_to_the_leading_template_is_dropped(spark):
    words = PASSAGE.split()
    near = " ".join([*words[:20], "changed", *words[21:]])
    far = " ".join([*words[:8], *(f"other{k}" for k in range(len(words) - 8))])
    got = texts(lines.drop_recurring_lines(documents(spark, [PASSAGE, PASSAGE, near, far])).collect())
    assert got[0] == PASSAGE and got[1] == "" and got[2] == "" and got[3] == far


def test_every_template_of_a_leaf_can_lead(spark):
    start = "all these lines begin".split()
    families = [[*start, *(f"{name}{k}" for k in "abcdefghijklmnop")] for name in ("one", "two", "three", "four")]
    variants = [" ".join([*words[:at], "changed", *words[at + 1:]]) for words in families for at in (6, 12, 19)]
    lone = " ".join([*start, *(f"lone{k}" for k in "abcdefghijklmnop")])
    got = texts(lines.drop_recurring_lines(documents(spark, [*variants, lone])).collect())
    assert {i for i, text in got.items() if text} == {0, 3, 6, 9, 12}


def test_short_lines_and_lines_without_spaces(spark):
    chinese = "本网站的所有内容均受版权保护未经许可不得转载"
    docs = documents(spark, [f"All rights reserved.\n{chinese}\n1995", "one\nAll rights reserved.\n\nPage 3\n1996",
                             f"{chinese}\ntwo\n \nPage 4\n1997", *(f"{chr(97 + k) * 3}\n\nPage {k}" for k in range(5, 30))])
    got = texts(lines.drop_recurring_lines(docs).collect())
    assert [got[i] for i in range(4)] == [f"All rights reserved.\n{chinese}\n1995", "one\n\nPage 3\n1996", "two\n \n1997", "fff\n"]


def test_statements_of_their_own_stay(spark):
    """Two documents are no evidence that a differing word or number is a mere field; a long notice is."""
    pairs = [("The capital of France is Paris", "The capital of France is Lyon"), ("My answer to this is no", "My answer to this is yes"),
             ("Water boils at 100 degrees", "Water boils at 212 degrees")]
    dated = "This notice was last changed on {} and holds for all visitors of the site"
    docs = documents(spark, ["\n".join(p[side] for p in pairs) + "\n" + dated.format(day) for side, day in enumerate(["2024-01-05", "2023-11-30"])])
    got = texts(lines.drop_recurring_lines(docs).collect())
    assert got[0] == docs.first().text and got[1] == "\n".join(p[1] for p in pairs)


def similar(a, b):
    return len(a) == len(b) and a[:4] == b[:4] and sum(x == y for x, y in zip(a, b)) >= 0.8 * len(a)


def test_dropped_lines_equal_a_comparison_of_all_lines(spark):
    """Long made-up lines, some exact copies, some with a word changed, so that any two documents are evidence enough."""
    rng = random.Random(4)
    bases = [[f"{rng.choice('abcd')}start", *(f"{chr(97 + f)}word{rng.choice('klmnopqrst')}" for _ in range(39))] for f in range(12)]
    told = []
    for doc in range(60):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(4, 40)] = f"other{rng.choice('klmnopqrst')}"
        told.append(words)
    group = list(range(60))  # smallest document that similar lines lead to
    for _ in range(60):
        group = [min(group[b] for b in range(60) if similar(told[a], told[b])) for a in range(60)]
    got = texts(lines.drop_recurring_lines(documents(spark, [" ".join(w) for w in told])).collect())
    assert {i for i, text in got.items() if text} == set(group)


def test_odd_rows(spark):
    docs = documents(spark, [PASSAGE, PASSAGE, PASSAGE, None], ids=[3, 3, None, None]).selectExpr(
        "*", "1 as leaf", "2 as owner", "'x' as n_dropped_lines")
    rows = lines.drop_recurring_lines(docs).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in rows) == [(-1, ""), (-1, ""), (3, PASSAGE), (3, PASSAGE)]
    assert all(r.n_chars in (None, len(r.text or "")) for r in rows)
    assert lines.drop_recurring_lines(docs.limit(0)).count() == 0
