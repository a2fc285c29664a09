"""Secret scanning with a trigram inverted index.

A regular expression that contains fixed text can only match a document that
holds that text's trigrams.  :func:`trigram_query` derives, from a rule's
pattern, the alternatives of trigrams of which one must be present in full.
The documents' postings for those trigrams are intersected, and only the
documents left are verified with the rule's expression.  A rule without
mandatory trigrams (a run of hexadecimal digits) scans every document.

Everything that touches documents is built from DataFrame functions.
"""

from __future__ import annotations

import re._constants as op
import re._parser as regex_parser
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.llm.staging import read_table, text_or_empty

#: Most alternatives kept while deriving a trigram query; beyond it the text run is cut.
MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class SecretRule:
    """One kind of secret: matches of ``pattern`` whose ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# A run of 24 or more characters of one class is the whole maximal run, so the length condition
# may stand in the pattern; for assignments it may not, because a short value uses up its text.
ASSIGNMENT = SecretRule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2, min_length=6)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]{16,}")
HEX_KEY = SecretRule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGNMENT, ACCESS_KEY, HEX_KEY)

# A key reaches to its END line.  Where that is missing, it reaches over the base64 lines, the last of
# which may be short; line ends may be written as \n.  The repeats never backtrack, so long keys need no stack.
PRIVATE_KEY = SecretRule(
    "private_key",
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\n]*+)*+(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++"
    r"(?:(?:\r?\n|(?:\\r)?\\n)[A-Za-z0-9+/]++=*+(?![^\r\n\\]))?)?")

#: Base kinds, then token formats with a published prefix.
RULES = BASE_RULES + (
    PRIVATE_KEY,
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("cloud_api_key", r"AIza[0-9A-Za-z_-]{35}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Lower-case trigrams that every match of ``pattern`` holds.

    A match holds all trigrams of at least one of the returned sets.  None
    means that some match needs no trigram, so the rule scans fully.
    """
    def extend(paths: set, items) -> set:
        for code, arg in items:
            if code is op.LITERAL:
                char = chr(arg).lower()
                paths = {((tail + char)[-2:], grams | ({tail + char} if len(tail) == 2 else set()))
                         for tail, grams in paths}
            elif code is op.SUBPATTERN:
                paths = extend(paths, arg[-1])
            elif code is op.BRANCH:
                paths = set().union(*(extend(paths, branch) for branch in arg[1]))
            elif code is op.MAX_REPEAT and arg[:2] == (0, 1):
                paths = paths | extend(paths, arg[2])
            elif code is op.MAX_REPEAT and arg[0] > 0:
                paths = {("", grams) for _, grams in extend(paths, arg[2])}
            else:
                paths = {("", grams) for _, grams in paths}
            if len(paths) > MAX_ALTERNATIVES:
                paths = {("", frozenset())}
        return paths

    found = {grams for _, grams in extend({("", frozenset())}, regex_parser.parse(pattern))}
    if frozenset() in found:
        return None
    return sorted((g for g in found if not any(other < g for other in found)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Inverted index rows (trigram, doc_id) of the given lower-case trigrams."""
    text = F.col("_lower")
    present = F.array_compact(F.array(*[F.when(text.contains(g), F.lit(g)) for g in trigrams]))
    return (docs.select("doc_id", F.lower(F.col("text")).alias("_lower"))
            .select("doc_id", F.explode(present).alias("trigram")))


def rule_candidates(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """(doc_id, rules): the indexed rules whose trigram query the document meets.

    Postings are intersected by counting, per document and alternative, how
    many of its trigrams are present; repeated ids only add candidates.
    """
    spark = docs.sparkSession
    terms = [(rule.kind, f"{rule.kind}:{n}", gram, len(grams))
             for rule in rules for n, grams in enumerate(trigram_query(rule.pattern) or ())
             for gram in sorted(grams)]
    query = spark.createDataFrame(terms, "rule string, alternative string, trigram string, needed int")
    postings = trigram_postings(docs, sorted({t[2] for t in terms}))
    # The query holds a few trigrams per rule, so its size is fixed by the rules.
    return (postings.join(F.broadcast(query), "trigram")
            .groupBy("doc_id", "rule", "alternative", "needed")
            .agg(F.count_distinct("trigram").alias("present"))
            .where("present = needed")
            .groupBy("doc_id").agg(F.collect_set("rule").alias("_rules")))


def rule_spans(text: Column, rule: SecretRule) -> Column:
    """Array of (start, end, kind) of the rule's matches, in code points, end exclusive.

    Matches are leftmost and do not overlap.  The texts between them give
    their positions, since a text is its gaps and matches in turn.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(F.length(part["value"]) >= rule.min_length, F.array_append(state["spans"], span))
        return F.struct(end.cast("bigint").alias("at"), found.otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, begin, step, lambda s: s["spans"])
                  ).otherwise(empty)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with ``secret_spans``: array of (start, end, kind), by start, then rule order.

    A null or empty text has no spans.  Rows with equal or null ids each get
    the spans of their own text.  An existing ``secret_spans`` is replaced.
    """
    indexed = [r for r in rules if trigram_query(r.pattern)]
    docs = docs.drop("secret_spans")
    text = text_or_empty()
    candidates = rule_candidates(docs, indexed).withColumnRenamed("doc_id", "_candidate_id")
    joined = docs.join(candidates, F.col("doc_id").eqNullSafe(F.col("_candidate_id")), "left")
    found = [F.when(F.array_contains("_rules", r.kind), rule_spans(text, r)) if r in indexed
             else rule_spans(text, r) for r in rules]
    order = F.array(*[F.lit(r.kind) for r in rules])
    ranked = F.transform(F.flatten(F.array_compact(F.array(*found))), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end")))
    spans = F.transform(F.array_sort(ranked), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.element_at(order, s["rank"].cast("int")).alias("kind")))
    return joined.withColumn("secret_spans", spans).drop("_candidate_id", "_rules")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans share one mark."""
    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], kept, F.lit(mark))).otherwise(state["out"]).alias("out"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, lambda s: F.concat(
        s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))).otherwise(text)


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark and ``n_chars`` following."""
    columns = docs.columns
    scanned = scan_secrets(docs, rules).withColumn("text", redact(F.col("text"), F.col("secret_spans")))
    if "n_chars" in columns:
        scanned = scanned.withColumn("n_chars", F.when(F.size("secret_spans") > 0, F.length("text").cast("bigint"))
                                     .otherwise(F.col("n_chars")))
    return scanned.select(*columns)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    spans = F.col("secret_spans")
    base = F.filter(spans, lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("bigint").alias(f"n_{r.kind}")
              for r in BASE_RULES]
    return scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(spans).alias("spans"))
