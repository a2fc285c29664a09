"""Text measures against a plain count, and thresholds that follow their group."""

import math
import random
import re

from pyspark.sql import functions as F

from storemix.llm import quality
from tests.llm.helpers import documents, save_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = ["a b c d e f g a b c d e", "x " * 40, None, "", "  \n\t", "one\ntwo\none\n \n \none", "é#* $% z &|<>",
         "a b c d e", "a a a a a a", "p q r s t u p q r s t v p q r s t", "w " * 20_000]


def expected(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_measures_equal_plain_count(spark, tmp_path):
    rows = quality.quality_verdicts(spark, save_documents(documents(spark, TEXTS), tmp_path)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert tuple(r)[1:7] == expected(TEXTS[r.doc_id]), TEXTS[r.doc_id]
        assert not (r.base_failed and r.kept)


def test_thresholds_follow_their_group(spark):
    """Many symbols are normal in one language and stand out in the other."""
    words = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(100, 400)]
    marked = [w.replace(" ", " # ") for w in words]
    docs = documents(spark, words + marked[:1], lang="en").union(documents(spark, marked, lang="code", ids=range(1000, 1300)))
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()}
    assert not kept[300] and all(kept[i] for i in range(1000, 1300)) and all(kept[i] for i in range(300))


def test_thresholds_are_near_exact_quantiles_and_equal_for_any_partitioning(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["x", "x", "x", "y"]), False,
             *[rng.choice([0.0, rng.lognormvariate(0, 1)]) for _ in quality.RATES]) for _ in range(3000)]
    table = spark.createDataFrame(rows, "lang string, source string, base_failed boolean, "
                                  + ", ".join(f"{r} double" for r in quality.RATES))
    got, again = ({(r["_lang"], r["_source"]): r for r in quality.adaptive_thresholds(t).collect()}
                  for t in (table.repartition(1), table.repartition(7)))
    assert got == again and len(got) == 6

    def limit(values):
        values = sorted(values)
        high, middle = (values[math.ceil(q * len(values)) - 1] for q in (quality.QUANTILE, 0.5))
        return high + quality.SPREAD * (high - middle)

    for (lang, source), r in got.items():
        for k, rate in enumerate(quality.RATES, 3):
            of_lang = [x[k] for x in rows if x[0] == lang]
            own = [x[k] for x in rows if x[:2] == (lang, source)]
            blend = (len(own) * limit(own) + quality.PRIOR * limit(of_lang)) / (len(own) + quality.PRIOR)
            assert math.isclose(r[f"max_{rate}"], blend, rel_tol=0.02)


def test_null_groups_empty_table_and_extra_columns(spark):
    text = " ".join(f"w{k}" for k in range(20))
    docs = documents(spark, [text, text], ids=[1, None], lang=None, source=None).withColumn("n_words", F.lit("x"))
    assert [r.kept for r in quality.judge_quality(docs).collect()] == [True, True]
    assert quality.judge_quality(docs.limit(0)).count() == 0
