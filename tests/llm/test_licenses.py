"""Licence matches against a plain search for phrases and word overlap."""

import re

from storemix.llm import licenses
from tests.llm.helpers import documents, save_documents

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIT = next(iter(licenses.NOTICES))
TEXTS = ["Under the MIT\nLicense. under the mit license", "(Apache License, Version 2.0)", "cc by\nnc cc-by-nc CC BY",
         None, "", "...", "under the mİt license K mit", "é under the mit license é", "mit", "the the",
         MIT.upper(), MIT.replace("granted", "given"), " ".join(MIT.split()[:12]), "w " * 30_000 + "cc by nc"]


def expected(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_equal_plain_search(spark, tmp_path):
    rows = {r.doc_id: r for r in licenses.license_report(
        spark, save_documents(documents(spark, TEXTS), tmp_path)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert tuple(rows[i])[1:6] == expected(text), text
        assert set(filter(None, rows[i].base_labels.split(","))) <= set(rows[i].labels.split(","))
    assert rows[10].labels == rows[11].labels == "mit" and rows[10].score == 1.0 and rows[11].score < 1.0
    assert rows[12].labels == "" and rows[8].score == 0.0


def test_prefix_holds_the_rarest_words():
    rows = licenses.prefix_index({}, {"a b c d e": "x"}, {"a": 9, "b": 1, "c": 5, "d": 2, "e": 7}, 0.8)
    assert [r[0] for r in rows] == ["b", "d"] and rows[1][1] == ["b"]


def test_edited_notice_near_a_rarer_word(spark):
    bsd = next(notice for notice, label in licenses.NOTICES.items() if label == "bsd")
    edited = bsd.replace("redistribution and", "Redistribution policy of this package for all users:").replace("source", "source and")
    edited = edited.replace("and and", "and")
    # The other texts make redistribution the rarest word, then binary, modification and permitted.
    rare = ["redistribution", "binary", "modification", "permitted"]
    common = " ".join(w for w in bsd.split() if w not in rare)
    docs = documents(spark, [edited, f"{bsd} {bsd}", *[common] * 9, *(" ".join(rare[k:]) for k in (1, 2, 3))])
    found = {r.doc_id: r.license_matches for r in licenses.license_matches(docs).collect()}
    assert [(m.label, m.score) for m in found[0]] == [("bsd", 1.0)]
    assert [(m.label, m.score) for m in found[1]] == [("bsd", 1.0)] * 2


def test_empty_table_repeated_rows_and_extra_columns(spark):
    docs = documents(spark, [TEXTS[0]] * 2, ids=[None, None]).selectExpr("*", "'x' as n_words", "1 as label")
    assert [len(r.license_matches) for r in licenses.license_matches(docs).collect()] == [2, 2]
    assert licenses.license_matches(docs.limit(0)).count() == 0
