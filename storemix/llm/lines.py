"""Removal of lines that recur across documents, by a tree of line templates.

Boilerplate often differs only in a number, a date or a name.  A line is
parsed to a fixed depth: its number of words, then its leading words with
numbers generalised.  The leaf reached holds the templates of such lines.  A
template that agrees in most words with one found in more documents belongs to
the same group.

Whatever recurs stays in its first document and leaves the later ones.  The more
a line can differ from the one that stays, the more evidence is asked that it is
boilerplate and no sentence of its own: the bytes that its copies have in
common, added up over all documents, must reach a limit, which is low for
exact copies, higher where numbers differ and highest where words do.  So two
short statements that differ in their last word are both kept.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.llm.graphs import connected_components
from storemix.llm.staging import read_table, staged, text_or_empty

#: Common bytes, over all documents, from which lines recur: equal lines, lines whose numbers differ, lines
#: whose words differ.  Bytes, because not every script has spaces between words.
EQUAL_BYTES, NUMBER_BYTES, WORD_BYTES = 32, 100, 250
#: Leading words on the path to a leaf.
DEPTH = 4
#: Share of words in which a line must agree with a leading template of its leaf.
SIMILARITY = 0.8
#: Stands for a variable field in a template.
FIELD = "<*>"

#: Documents without an id count as one document that comes after all others.
LAST_ID = 2**63 - 1


def generalise(line: Column) -> Column:
    """The line with runs of digits, also joined by signs as in dates, replaced by a field mark.

    A line without letters is left as it is, for its numbers are all it says.
    """
    return F.when(line.rlike(r"\p{L}"), F.regexp_replace(F.trim(line), r"[0-9]+(?:[.,:/-][0-9]+)*", FIELD)
                  ).otherwise(F.trim(line))


def parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Rows (owner, line, template text, leaf) of every line that is not blank."""
    lines = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("owner"),
                        F.explode(F.split(text_or_empty(), "\n")).alias("line"))
    template = generalise(F.col("line"))
    return (lines.where(F.trim("line", F.lit(" \t\r\f\v")) != "").select("owner", "line", template.alias("template"))
            .withColumn("leaf", F.xxhash64(F.length("template") - F.length(F.replace("template", F.lit(" "))),
                                           F.substring_index("template", " ", depth))))


def merged_templates(templates: DataFrame, depth: int, similarity: float) -> DataFrame:
    """Links (a, b) between templates of one leaf that agree in enough words.

    ``templates`` has (leaf, template, documents, words), with a small hash for
    each word.  Two templates that agree in all but m words have one of m + 1
    parts in common, so a template only meets those in its buckets, one for
    each part.  There, all compare with the one found in most documents.  Those
    that differ from it meet again without it, until no bucket has two left.
    """
    parts = F.size("words") - F.ceil(similarity * F.size("words")) + 1
    rest = F.greatest(F.size("words") - depth, F.lit(0))
    place = lambda k: F.floor(k * rest / parts).cast("int")
    part = lambda k: F.xxhash64("leaf", k, F.slice("words", depth + 1 + place(k), place(k + 1) - place(k)))
    entries = templates.select("template", F.struct("documents", "template").alias("rank"),
                               F.explode(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), part)).alias("bucket"))
    side = lambda name: templates.select(F.col("template").alias(name), F.col("words").alias(f"{name}_words"))
    agree = F.size(F.filter(F.zip_with("a_words", "b_words", lambda a, b: a == b), lambda same: same))
    links = None
    while True:
        # A template alone in a bucket meets nothing there.
        tops = entries.groupBy("bucket").agg(F.max("rank").alias("top"), F.count("*").alias("n")).where("n > 1")
        entries = staged(entries.join(tops.drop("n"), "bucket").where("rank != top"), "entries")
        if links is not None and entries.isEmpty():
            return links
        met = entries.select(F.col("template").alias("a"), F.col("top.template").alias("b")).distinct()
        found = staged(met.join(side("a"), "a").join(side("b"), "b").where(agree >= similarity * F.size("b_words"))
                       .select("a", "b"), "similar")
        links = found if links is None else links.union(found)
        entries = entries.drop("top").join(found.select(F.col("a").alias("template")), "template", "left_anti")


def recurring_lines(docs: DataFrame, depth: int = DEPTH, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (owner, line_hash): the lines that each document has to drop.

    Hashes travel instead of texts: of each line and template and, in leaves
    where templates could be merged, two bytes for each word.
    """
    parsed = parse_lines(docs, depth)
    name = F.xxhash64("leaf", "template").alias("template")
    common = F.octet_length(F.replace("template", F.lit(FIELD)))
    keys = staged(parsed.select("owner", "leaf", name, common.alias("bytes"), F.xxhash64("line").alias("line_hash")), "lines")
    templates = staged(
        keys.groupBy("leaf", "template", "bytes", "owner").agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high"))
        .groupBy("leaf", "template", "bytes").agg(F.count("*").alias("documents"), F.min("owner").alias("first"),
                                                  (F.min("low") != F.max("high")).alias("varied")), "templates")
    several = (templates.groupBy("leaf").agg(F.count("*").alias("n"), (F.sum("documents") * F.max("bytes")).alias("common"))
               .where((F.col("n") > 1) & (F.col("common") >= WORD_BYTES)).select("leaf"))
    candidates = templates.join(several, "leaf", "left_semi").select("template", "documents")
    word = lambda w: F.shiftright(F.xxhash64(w), 48).cast("short")
    worded = staged(parsed.select("leaf", name, F.transform(F.split("template", " "), word).alias("words"))
                    .dropDuplicates(["template"]).join(candidates, "template"), "worded")

    groups = connected_components(merged_templates(worded, depth, similarity)).withColumnRenamed("node", "template")
    # A document counts once for its group, however many of its lines belong there.
    merged = staged(groups.join(keys, "template").groupBy("component", "owner").agg(F.min("bytes").alias("bytes"))
                    .groupBy("component").agg((F.count("*") * F.min("bytes")).alias("common"), F.count("*").alias("documents"),
                                              F.min("owner").alias("group_first"))
                    .where((F.col("common") >= WORD_BYTES) & (F.col("documents") > 1))
                    .join(groups, "component").select("template", "group_first"), "merged")
    enough = F.when(F.col("varied"), NUMBER_BYTES).otherwise(EQUAL_BYTES)
    alone = F.when((F.col("documents") > 1) & (F.col("documents") * F.col("bytes") >= enough), F.col("first"))
    dropped = (templates.where("documents > 1").join(merged, "template", "full")
               .select("template", F.coalesce("group_first", alone).alias("keeper")).where("keeper is not null"))
    return keys.join(dropped, "template").where("owner > keeper").select("owner", "line_hash").distinct()


def drop_recurring_lines(docs: DataFrame, depth: int = DEPTH, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that an earlier document holds, and ``n_dropped_lines``.

    "Earlier" means a smaller ``doc_id``.  Null and empty texts, and texts
    without a recurring line, stay as they are.  Rows that share an id count
    as one document, so a repeated row keeps the same lines as its twin.
    ``n_chars`` follows the text where it is present.
    """
    docs = docs.drop("n_dropped_lines")
    dropped = (recurring_lines(docs, depth, similarity)
               .groupBy(F.col("owner").alias("_owner")).agg(F.collect_list("line_hash").alias("_dropped")))
    joined = docs.join(dropped, F.coalesce("doc_id", F.lit(LAST_ID)) == F.col("_owner"), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_dropped", F.xxhash64(x)))
    changed = F.col("_dropped").isNotNull() & F.col("text").isNotNull()
    text = F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text"))
    count = F.when(changed, F.size(lines) - F.size(kept)).otherwise(F.lit(0)).cast("bigint")
    out = joined.withColumns({"_text": text, "n_dropped_lines": count})
    out = out.select(*[F.col("_text").alias(c) if c == "text" else F.col(c) for c in docs.columns],
                     "n_dropped_lines")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_dropped_lines") > 0, F.length("text").cast("bigint"))
                             .otherwise(F.col("n_chars")))
    return out


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the text that remains once recurring lines are dropped."""
    return drop_recurring_lines(read_table(spark, folder, "documents")).select("doc_id", "n_dropped_lines", "text")
