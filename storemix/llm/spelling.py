"""Spelling variants: rare words that are one letter away from a far more frequent one.

Every word is marked with a terminator and written in all its rotations.  In
the rotation that starts behind a letter, that letter comes last, so all words
that differ in it alone share everything before it: they stand side by side
once the rotations are sorted.  The word without that letter is the shared part
itself, and stands just before them.  One scan of the sorted rotations
therefore meets every pair of words that one inserted, deleted or replaced
letter parts, in groups that hold at most one word per letter of the alphabet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemix.llm.staging import record_batches, record_rows, staged

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What parts the runs of letters that count as words.
OTHER_SIGNS = r"[^A-Za-zÀ-ÿ]+"
END = "$"
#: Code points of the shortest word that is compared.
MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as frequent as its variant a word must be.
RATIO = 10
#: Rotations of a word take the square of its length.  Pairs with a longer word than this are found by halves.
LONG_WORD = 100


def words_of(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, word), one per run of letters in a text; only A-Z are lower-cased."""
    run = F.explode(F.split("text", OTHER_SIGNS)).alias("word")
    # Most words have no capital; the general lower case is only a quick test for one.
    small = F.when(F.col("word") == F.lower("word"), F.col("word")).otherwise(F.translate("word", UPPER, UPPER.lower()))
    return docs.select("doc_id", run).where("word != ''").select("doc_id", small.alias("word"))


def word_counts(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (word, n) of the words that are long and frequent enough to be compared."""
    return (words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _neighbour_summary(members: list[tuple[str, int]], short: int | None) -> Iterator[tuple[str, int, int, str]]:
    """Rows (word, number of near words, n and text of the best of them) of one group.

    ``members`` are the rotations that end in the letter their words differ
    in; ``short`` is the count of the word without it, whose rotation is the
    shared part.
    """
    ranked = []
    for rotation, n in members:
        tail, _, head = rotation.partition(END)
        # Taking out any letter of a run gives the same word, so only the run's first one counts.
        ranked.append((-n, head + tail, rotation[-2] != rotation[-1]))
    ranked.sort()
    if short is not None:
        tail, _, head = members[0][0][:-1].partition(END)
        word = head + tail
        if longer := [m for m in ranked if m[2]]:
            yield word, len(longer), -longer[0][0], longer[0][1]
    for i, (_, own, first_of_run) in enumerate(ranked):
        near, count = [m[:2] for m in ranked[i == 0:][:1]], len(ranked) - 1
        if short is not None and first_of_run:
            near, count = [*near, (-short, word)], count + 1
        if count:
            n, best = min(near)
            yield own, count, -n, best


def scan_rotations(rows: Iterator[tuple[str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """Summaries of all groups in sorted rotations (rotation, n).

    A rotation belongs to the group of the part before its last letter, and may
    open a group itself.  Open groups are prefixes of each other.
    """
    open_groups: list[tuple[str, int | None, list[tuple[str, int]]]] = []

    def closed(until: str) -> Iterator[tuple[str, int, int, str]]:
        while open_groups and not until.startswith(open_groups[-1][0]):
            _, short, members = open_groups.pop()
            if len(members) + (short is not None) > 1:
                yield from _neighbour_summary(members, short)

    for rotation, n in rows:
        yield from closed(rotation)
        if rotation[-1] != END:
            shared = rotation[:-1]
            if not open_groups or open_groups[-1][0] != shared:
                open_groups.append((shared, None, []))
            open_groups[-1][2].append((rotation, n))
        open_groups.append((rotation, n, []))
    yield from closed("\0")


NEAR = "word string, near long, best_n long, best string"


def near_words(counts: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Rows (word, near, best_n, best) that add up to each word's near words and its most frequent one.

    A word has a row per group in which it has near words, and none if it has
    no near word.  ``counts`` holds distinct words of ``min_length`` or more.
    """
    length = F.char_length("word")
    marked = F.concat("word", F.lit(END), "word", F.lit(END))
    rotations = (counts.where(length <= LONG_WORD + 1)
                 .select("n", marked.alias("marked"), (length + 1).alias("size"), F.explode(F.sequence(F.lit(1), length + 1)).alias("at"))
                 .select(F.substring("marked", F.col("at"), F.col("size")).alias("rotation"), "n"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(scan_rotations(record_rows(batches)), NEAR)

    # All rotations of a group share at least as many letters as the shortest word has.
    near = (rotations.repartition(F.left("rotation", F.lit(min_length))).sortWithinPartitions("rotation").mapInArrow(scan, NEAR))
    return near.union(_near_long_words(counts))


def _near_long_words(counts: DataFrame) -> DataFrame:
    """The rows of :func:`near_words` for pairs with a word of more than LONG_WORD + 1 letters.

    One edit leaves the first or the last half of the shorter word as it is, so
    near words share a half.
    """
    length = F.char_length("word")
    half = F.floor(F.col("size") / 2).cast("int")
    halves = (counts.where(length > LONG_WORD)
              .select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
              .select("*", F.explode(F.array(F.concat(F.lit("<"), F.md5(F.left("word", half))),
                                             F.concat(F.lit(">"), F.md5(F.right("word", F.col("size") - half))))).alias("half")))
    left, right = (halves.select("size", "half", F.col("word").alias(f"{side}_word"), F.col("n").alias(f"{side}_n"))
                   for side in "ab")
    pairs = (left.where(F.char_length("a_word") == F.col("size")).join(right, ["size", "half"])
             .where((F.char_length("b_word") > LONG_WORD + 1) & (F.levenshtein("a_word", "b_word", 1) == 1))
             .select("a_word", "a_n", "b_word", "b_n"))
    both = pairs.union(pairs.select("b_word", "b_n", "a_word", "a_n")).distinct()
    return both.select("a_word", F.lit(1).cast("long"), "b_n", "b_word")


def spelling_forms(counts: DataFrame, min_length: int = MIN_LENGTH, ratio: int = RATIO) -> DataFrame:
    """One row per word: its count, near words, and the form that it is a variant of.

    ``counts`` holds distinct words with their counts.  Near words differ by
    one inserted, deleted or replaced code point.  ``form`` is the most
    frequent near word (the smallest in code-point order on ties) if it is at
    least ``ratio`` times as frequent, else null.
    """
    alone = counts.select("word", "n", F.lit(0).alias("near"), F.lit(None).cast("long").alias("best_n"),
                          F.lit(None).cast("string").alias("best"))
    best = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("less"), F.col("best"))))
    found = (near_words(counts, min_length).withColumn("n", F.lit(None).cast("long")).unionByName(alone)
             .groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), best.alias("_best"))
             .select("word", "n", "n_near", F.col("_best.best").alias("_form"), (-F.col("_best.less")).alias("_form_n")))
    is_variant = F.col("_form_n") >= ratio * F.col("n")
    return found.select("word", F.when(is_variant, F.col("_form")).alias("form"), "n", "n_near",
                        F.when(is_variant, F.col("_form_n")).alias("form_n"))


def spelling_groups(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The rows of :func:`spelling_forms` with the root that their forms lead to.

    ``words`` has a row per occurrence (column word; null and empty words are
    left out).  A word without a form is its own root.  An empty table gives
    no rows.
    """
    forms = staged(spelling_forms(staged(word_counts(words, min_length, min_count), "word-counts"), min_length, ratio), "spelling-forms")
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is at least `ratio` times as frequent as the word before it, which bounds the steps to a root.
    steps = math.log((forms.agg(F.max("n")).first()[0] or 1) / min_count + 1, ratio)
    for _ in range(math.ceil(math.log2(max(1.0, steps)))):  # every round doubles the steps taken
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = staged(links.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "spelling-roots")
    return (forms.join(links, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
