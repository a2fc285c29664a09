"""Text quality rules with thresholds that adapt to language and source.

Each document gets a few counts (word lengths, symbols, repeated lines and
passages).  Quantile sketches of the derived rates are built per language and
source and merged into one sketch per language.  A document fails when one of
its rates lies beyond its own group's upper threshold, so no cut-off is fixed
for all languages.

A sketch counts the values in buckets that each span 1 % of their size.  Counts
merge exactly in any order, so verdicts do not depend on how rows are dealt to
tasks.  All steps are DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemix.llm.staging import read_table, staged, text_or_empty

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
#: Rates that make a document worse as they rise.
RATES = ("symbol_rate", "dup_line_rate", "repeat_rate", "word_length")
#: A rate fails above  q + SPREAD * (q - median)  of its group, q being this quantile.
QUANTILE = 0.95
SPREAD = 1.0
#: Documents that a language's thresholds weigh against those of a source's own documents.
PRIOR = 200
#: Ratio between the ends of a bucket of the quantile sketches.
BUCKET = 1.01


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column, size: Column, window: int = WINDOW) -> Column:
    """Words lying in a ``window``-word passage found twice or more in the text.

    Passages are compared by 64-bit hashes.  Texts without a repeated passage,
    the most by far, stop at the comparison of two sizes.
    """
    shifted = F.arrays_zip(*[F.slice(words, k + 1, F.greatest(size - window + 1, F.lit(0))).alias(f"w{k}")
                             for k in range(window)])
    hashes = F.transform(shifted, lambda w: F.xxhash64(*[w[f"w{k}"] for k in range(window)]))

    def covered(all_hashes: Column) -> Column:
        placed = F.sort_array(F.transform(all_hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        count = F.size(placed)
        # Neighbours in hash order with equal hashes are occurrences of one repeated passage.
        near = F.arrays_zip(placed.alias("x"),
                            F.concat(F.array(F.lit(None)), F.slice(placed["h"], 1, count - 1)).alias("before"),
                            F.slice(placed["h"], 2, count).alias("after"))
        same = F.filter(near, lambda n: (n["x"]["h"] == n["before"]) | (n["x"]["h"] == n["after"]))
        starts = F.sort_array(F.transform(same, lambda n: n["x"]["i"]))
        begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("sum"))
        return F.aggregate(starts, begin, lambda s, i: F.struct(
            (i + window).alias("end"), (s["sum"] + i + window - F.greatest(i, s["end"])).alias("sum")),
            lambda s: s["sum"])

    # A one-element array binds the hashes, so they are computed once per text.
    bound = F.transform(F.array(hashes), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))
    return F.when(size > window, bound[0]).otherwise(F.lit(0)).cast("bigint")


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each text; a null text counts as empty."""
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    prepared = docs.select("doc_id", "lang", "source", text_or_empty().alias("_text"))
    prepared = prepared.select("*", words_of(text).alias("_words"), lines.alias("_lines"))
    size = F.size("_words")
    return prepared.select(
        "doc_id", "lang", "source",
        size.cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        repeated_words(F.col("_words"), size).alias("n_repeat_words"))


def with_rates(measures: DataFrame) -> DataFrame:
    """``measures`` with the rates that the thresholds judge and the fixed base verdict."""
    per = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    words, chars = F.col("n_words"), F.col("word_chars")
    return measures.select(
        "*",
        per(F.col("n_symbols"), chars).alias("symbol_rate"),
        per(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_rate"),
        per(F.col("n_repeat_words"), words).alias("repeat_rate"),
        per(chars, words).alias("word_length"),
        ((words < 10) | (100 * F.col("n_repeat_words") > 20 * words)).alias("base_failed"))


def rate_sketches(measured: DataFrame) -> DataFrame:
    """Rows (lang, source, rate, bucket, n, top): documents per bucket of each rate, and their largest value."""
    rates = F.posexplode(F.array(*map(F.col, RATES))).alias("rate", "value")
    bucket = F.when(F.col("value") > 0, F.floor(F.log("value") / math.log(BUCKET)))
    return (measured.select("lang", "source", rates)
            .groupBy("lang", "source", "rate", bucket.alias("bucket"))
            .agg(F.count("*").alias("n"), F.max("value").alias("top")))


def merge_sketches(sketches: DataFrame, *groups: str) -> DataFrame:
    """The sketches of all rows that agree in ``groups`` as one."""
    return sketches.groupBy(*groups, "rate", "bucket").agg(F.sum("n").alias("n"), F.max("top").alias("top"))


def sketch_limits(sketches: DataFrame, *groups: str) -> DataFrame:
    """Rows (groups, n, limits): documents per group and the upper threshold of each rate.

    A quantile is read as the largest value in its bucket, so it exceeds the
    exact one by 1 % at most.
    """
    whole = Window.partitionBy(*groups, "rate")
    below = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)  # nulls, the zeros, come first
    ranked = sketches.select("*", F.sum("n").over(below).alias("_below"), F.sum("n").over(whole).alias("_all"))
    quantile = lambda q: F.min(F.when(F.col("_below") >= q * F.col("_all"), F.col("top")))
    high, middle = quantile(QUANTILE), quantile(0.5)
    limits = ranked.groupBy(*groups, "rate").agg(F.max("_all").alias("n"), (high + SPREAD * (high - middle)).alias("limit"))
    return limits.groupBy(*groups).agg(
        F.max("n").alias("n"), F.array(*[F.max(F.when(F.col("rate") == k, F.col("limit"))) for k in range(len(RATES))]).alias("limits"))


def adaptive_thresholds(measured: DataFrame, prior: int = PRIOR) -> DataFrame:
    """Upper threshold of every rate per (lang, source), as columns ``max_<rate>``.

    Only documents that pass the base rules shape the sketches.  A source's
    threshold is the mean of its own, weighted by its documents, and its
    language's, weighted by ``prior``: the fewer documents, the less they decide.
    """
    sketches = staged(rate_sketches(measured.where(~F.col("base_failed"))), "sketches")
    own = sketch_limits(sketches, "lang", "source")
    shared = sketch_limits(merge_sketches(sketches, "lang"), "lang").select(
        F.col("lang").alias("_lang"), F.col("limits").alias("_limits"))
    both = own.join(shared, F.col("lang").eqNullSafe(F.col("_lang")))
    blend = lambda k: (F.col("n") * F.col("limits")[k] + prior * F.col("_limits")[k]) / (F.col("n") + prior)
    # Equal thresholds must not fall below themselves by rounding.
    limit = lambda k: F.when(F.col("limits")[k] == F.col("_limits")[k], F.col("limits")[k]).otherwise(blend(k))
    return both.select("_lang", F.col("source").alias("_source"), *[limit(k).alias(f"max_{r}") for k, r in enumerate(RATES)])


def judge_quality(docs: DataFrame, prior: int = PRIOR) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    Null languages and sources form groups of their own.  A group without a
    single document that passes the base rules has no threshold; its
    documents all fail by the base rules.  An empty table gives no rows.
    """
    measured = staged(with_rates(text_measures(docs)), "quality")
    limits = adaptive_thresholds(measured, prior)
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                           & F.col("source").eqNullSafe(F.col("_source")), "left")
    within = F.lit(True)
    for rate in RATES:
        within = within & (F.col(rate) <= F.col(f"max_{rate}"))
    return joined.select(*measured.columns, (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
