"""Similarity join of documents on their word 5-grams.

Two documents link when the Jaccard similarity of their shingle sets is 0.8 or
more.  Texts with equal sets form a class first, and only one text of each
class goes on.

Similar sets must share a number of the tokens (shingle hashes) that come first
in any fixed order, their prefixes.  Tokens in few prefixes are indexed
alone: documents that share one are candidates.  Tokens in many prefixes would
pair far too many documents.  A document with many of those goes through a
second index, whose order puts rare tokens first.  Where its prefix, extended
by some tokens, still holds frequent tokens, pairs of them are indexed instead
of single ones.  All candidates are verified on their whole sets.

Large groups of near copies are never paired in full.  Each bucket compares its
documents with one of them, and pairs that are then already connected need no
comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.llm.graphs import connected_components, dealt
from storemix.llm.staging import read_table, staged
from storemix.sources.sinks import publish_bucketed

WORDS = 5
#: Similarity threshold 4/5, kept as whole numbers so that no rounding decides a link.
SHARE, WHOLE = 4, 5
#: Tokens in the prefixes of this many documents or more are frequent.
FREQUENT = 16
#: Rounds of comparing buckets with one document each, before their remaining pairs.
PIVOT_ROUNDS = 2
#: Documents of one block when remaining pairs are compared in full.
BLOCK = 200

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xFF51AFD7ED558CCD], np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word 5-grams.

    A-Z count as lower case and words end at ASCII white space.  A text of
    fewer than five words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < WORDS:
        hashes = (hashes * _FACTORS[:len(words)]).sum(keepdims=True) + np.uint64(len(words)) if words else hashes
    else:
        n = len(words) - WORDS + 1
        hashes = sum(hashes[k:k + n] * _FACTORS[k] for k in range(WORDS))
    return np.unique(hashes.view(np.int64))


def required(size: int) -> int:
    """Smallest overlap of a set of ``size`` with any similar set."""
    return -(-SHARE * size // WHOLE)


def extension(size: int) -> int:
    """Tokens that two similar sets, the smaller of ``size``, share in their prefixes at least."""
    return max(1, -(-size // 20))


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)
            batch = []
    if batch:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)


def _map_rows(df: DataFrame, make: Callable[..., Iterator[tuple]], ddl: str, schema: pa.Schema) -> DataFrame:
    """``make`` applied to every row's values, its tuples becoming rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched((out for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))
                         for out in make(*row)), schema)
    return df.mapInArrow(run, ddl)


def _profile(doc_id: int | None, text: str | None) -> Iterator[tuple]:
    tokens = shingle_set(text)
    digest = np.frombuffer(xxhash.xxh3_128_digest(tokens.tobytes()), np.int64)
    prefix = tokens[:len(tokens) - required(len(tokens)) + extension(len(tokens))]
    yield doc_id, len(tokens), int(digest[0]), int(digest[1]), prefix


PROFILE = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("d1", pa.int64()), ("d2", pa.int64()),
                     ("prefix", pa.list_(pa.int64()))])


def shingle_profiles(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n, d1, d2, prefix): set size, digest of the set, and its first tokens in hash order."""
    return _map_rows(docs.select(F.col("doc_id").cast("long"), "text"), _profile,
                     "doc_id long, n long, d1 long, d2 long, prefix array<long>", PROFILE)


def _similar_sizes(a: str, b: str) -> Column:
    return F.expr(f"{WHOLE} * least({a}, {b}) >= {SHARE} * greatest({a}, {b})")


def _least_shared(a: str, b: str) -> Column:
    """:func:`extension` of the smaller set, as a column."""
    return F.expr(f"greatest(1, (least({a}, {b}) + 19) div 20)")


def rare_pairs(postings: DataFrame) -> DataFrame:
    """Rows (a, b, na, nb, fa, fb, shared) of documents that share tokens.

    ``postings`` has (token, doc, n, f); every token has fewer than FREQUENT
    rows, so a token gives a bounded number of pairs.
    """
    lists = postings.groupBy("token").agg(F.collect_list(F.struct("doc", "n", "f")).alias("docs"))
    pairs = (lists.select("docs", F.explode("docs").alias("x")).select("x", F.explode("docs").alias("y"))
             .where("x.doc < y.doc").where(_similar_sizes("x.n", "y.n")))
    return pairs.groupBy(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"), F.col("x.n").alias("na"),
                         F.col("y.n").alias("nb"), F.col("x.f").alias("fa"), F.col("y.f").alias("fb")
                         ).agg(F.count("*").alias("shared"))


def with_frequency(tokens: DataFrame) -> DataFrame:
    """``tokens`` (token, ...) with ``df``, the rows of that token, where it has two or more."""
    return tokens.join(dealt(tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")), "token")


def _band(size: int) -> int:
    """Size class; similar sets are in the same or in neighbouring classes."""
    return int(math.log(size, WHOLE / SHARE) + 1e-9)


def _signatures(doc: int, n: int, tokens: list[dict]) -> Iterator[tuple]:
    """Index entries of a set whose tokens come with their frequency, rarest first.

    With ``parts`` classes of tokens, two similar sets share ``parts`` + 1
    tokens in their extended prefixes.  If none is rare, two of them are in
    the same class, so the sets share that pair.
    """
    for band in (_band(n), _band(n) + 1):
        parts = max(1, int((WHOLE / SHARE) ** band / 10))
        prefix = tokens[:n - required(n) + parts + 1]
        classes: dict[int, list[int]] = {}
        for t in prefix:
            if t["df"] < FREQUENT:
                yield t["token"], doc, n
            else:
                classes.setdefault(t["token"] % parts, []).append(t["token"])
        for held in classes.values():
            for i, first in enumerate(held):
                for second in held[:i]:
                    low, high = sorted((first, second))
                    yield xxhash.xxh3_64_intdigest(b"%d %d %d" % (band, low, high)) - (1 << 63), doc, n


def frequent_buckets(sets: DataFrame) -> DataFrame:
    """Rows (bucket, doc, n) of the second index, for documents full of frequent tokens.

    A set that is there twice counts as one, and sets that share an id stay apart.
    """
    tokens = sets.select("doc", "n", F.xxhash64("tokens").alias("set"), F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("df"))
    ordered = (tokens.join(dealt(counts), "token").groupBy("doc", "n", "set")
               .agg(F.sort_array(F.collect_set(F.struct("df", "token"))).alias("tokens")).drop("set"))
    schema = pa.schema([("bucket", pa.int64()), ("doc", pa.int64()), ("n", pa.int64())])
    return _map_rows(ordered, _signatures, "bucket long, doc long, n long", schema).distinct()


def stored_sets(docs: DataFrame) -> DataFrame:
    """Rows (doc, n, tokens) with the whole shingle set of every text, stored in buckets by document.

    The sets are by far the widest rows and are looked up again in every round.
    In buckets they stay where they are, and only ids move to them.
    """
    schema = pa.schema([("doc", pa.int64()), ("n", pa.int64()), ("tokens", pa.list_(pa.int64()))])
    sets = _map_rows(docs.select(F.col("doc_id").cast("long"), "text"),
                     lambda doc, text: [(doc, len(s := shingle_set(text)), s)], "doc long, n long, tokens array<long>", schema)
    return publish_bucketed(sets, "shingle_sets", ["doc"])


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows (a, b) of ``pairs`` whose whole sets are similar."""
    def side(name: str) -> DataFrame:
        return dealt(sets.select(F.col("doc").alias(name), F.col("tokens").alias(f"{name}_tokens")))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["a_tokens"], batch["b_tokens"]):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(WHOLE * both >= SHARE * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(similar, "a long, b long")


def sparse_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Similar pairs (a, b) that connect the same documents as all similar ones of ``pairs``.

    Each document is compared with its first partner, then only with partners
    to which it is not yet connected.
    """
    links = staged(verified(pairs.groupBy("b").agg(F.min("a").alias("a")), sets), "links")
    known = connected_components(links)
    rest = pairs
    for side in ("a", "b"):
        place = known.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}"))
        rest = rest.join(dealt(place), side, "left").withColumn(f"in_{side}", F.coalesce(f"in_{side}", side))
    return staged(links.union(verified(rest.where("in_a != in_b"), sets)), "links")


def _block_links(table: pa.Table) -> pa.Table:
    """Similar pairs of two blocks' documents that are in different components."""
    component, block, doc = (table[c].to_numpy() for c in ("component", "own", "doc"))
    tokens = [t.values.to_numpy() for t in table["tokens"]]
    size = np.array([len(t) for t in tokens])
    apart = np.triu(component[:, None] != component[None, :])
    if table["low"][0].as_py() != table["high"][0].as_py():
        apart &= block[:, None] != block[None, :]
    apart &= WHOLE * np.minimum.outer(size, size) >= SHARE * np.maximum.outer(size, size)
    found = []
    for i, j in zip(*np.nonzero(apart)):
        both = len(np.intersect1d(tokens[i], tokens[j], assume_unique=True))
        if WHOLE * both >= SHARE * (size[i] + size[j] - both):
            found.append((doc[i], doc[j]))
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def remaining_links(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Similar pairs among documents (bucket, doc, component) of different components.

    Components that meet in buckets form a group.  Its documents are dealt to
    blocks, and every two blocks are compared in a task of their own, so sets
    travel once per block instead of once per pair.
    """
    least = placed.groupBy("bucket").agg(F.min("component").alias("b"))
    met = placed.join(dealt(least), "bucket").select(F.col("component").alias("a"), "b")
    groups = connected_components(met).select(F.col("node").alias("component"), F.col("component").alias("group"))
    members = staged(placed.select("doc", "component").distinct().join(dealt(groups), "component"), "members")
    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks"))
    blocked = (members.join(dealt(blocks), "group").withColumn("own", F.pmod(F.xxhash64("doc"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
    return (blocked.join(dealt(sets.select("doc", "tokens")), "doc").select("group", "low", "high", "own", "doc", "component", "tokens")
            .groupBy("group", "low", "high").applyInArrow(_block_links, "a long, b long"))


def bucket_links(buckets: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """``links`` with further ones, so that similar documents of a bucket are connected.

    A bucket may hold any number of documents.  In each round it compares them
    with one of its own, another one in every bucket; buckets within one
    component are done.  Whatever is left after the rounds is compared in full.
    """
    buckets = staged(buckets, "buckets")
    for turn in count():
        known = connected_components(links)
        placed = buckets.join(dealt(known), F.col("doc") == F.col("node"), "left").select(
            "bucket", "doc", "n", F.coalesce("component", "doc").alias("component"))
        split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")
                                             ).where("low < high").select("bucket")
        current = staged(placed.join(dealt(split), "bucket"), "buckets")
        if current.isEmpty():
            return links
        buckets = current.drop("component")
        if turn == PIVOT_ROUNDS:
            return staged(links.union(remaining_links(current, sets)), "links")
        # First the smallest id, so that a group meets in one document; then one that differs by bucket.
        mask = F.xxhash64("bucket", F.lit(turn)) if turn else F.lit(0).cast("long")
        pivots = current.groupBy("bucket").agg(F.min(F.col("doc").bitwiseXOR(mask)).alias("least")).select(
            "bucket", F.col("least").bitwiseXOR(mask).alias("doc"))
        others = pivots.join(dealt(current), ["bucket", "doc"])
        others = others.select("bucket", F.col("doc").alias("other"), F.col("n").alias("m"),
                               F.col("component").alias("apart"))
        pairs = (current.join(dealt(others), "bucket").where("component != apart").where(_similar_sizes("n", "m"))
                 .select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct())
        links = staged(links.union(sparse_links(pairs, sets)), "links")


def link_documents(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the own one
    included.  Texts without words link with nothing.  Rows that share an id are
    each placed by their own text.  Rows without an id get the component of an
    equal text that has one, else null.
    """
    profiles = staged(shingle_profiles(docs), "profiles")
    classes = (profiles.where("n > 0 and doc_id is not null").groupBy("d1", "d2")
               .agg(F.min("doc_id").alias("doc")))
    classes = staged(classes, "classes")

    # Few documents are copies; with their number known, Spark can leave them out without moving the rest.
    copies = staged(profiles.select("d1", "d2", "doc_id").join(dealt(classes), ["d1", "d2"]).where("doc_id != doc")
                    .select("d1", "d2", "doc_id").distinct(), "copies")
    single = profiles.where("n > 1 and doc_id is not null").join(
        copies, ["d1", "d2", "doc_id"], "left_anti")
    tokens = single.select(F.col("doc_id").alias("doc"), F.explode("prefix").alias("token"))
    sizes = single.select(F.col("doc_id").alias("doc"), "n")
    shared = staged(with_frequency(tokens).join(dealt(sizes), "doc"), "shared")
    frequent = shared.where(F.col("df") >= FREQUENT).groupBy("doc", "n").agg(F.count("*").alias("f"))
    frequent = staged(frequent, "frequent")
    rare = (shared.where(F.col("df") < FREQUENT).join(dealt(frequent.drop("n")), "doc", "left")
            .select("token", "doc", "n", F.coalesce("f", F.lit(0)).alias("f")))
    # Similar documents share so many prefix tokens, rare and frequent ones together.
    pairs = staged(rare_pairs(rare).where(F.col("shared") + F.least("fa", "fb") >= _least_shared("na", "nb"))
                   .select("a", "b"), "pairs")

    # Documents that could reach that number with frequent tokens alone.
    full = frequent.where(F.expr(f"f >= greatest(1, (({SHARE} * n + {WHOLE - 1}) div {WHOLE} + 19) div 20)"))
    wanted = staged(pairs.select("a").union(pairs.select("b")).union(full.select("doc")).distinct(), "wanted")
    sets = stored_sets(docs.join(wanted, F.col("doc_id") == F.col("a")))

    links = sparse_links(pairs, sets)
    buckets = frequent_buckets(sets.join(dealt(full.select("doc")), "doc", "left_semi"))
    components = connected_components(bucket_links(buckets, sets, links))
    placed = classes.join(dealt(components), F.col("doc") == F.col("node"), "left").select(
        "d1", "d2", F.coalesce("component", "doc").alias("component"))
    return (profiles.drop("prefix").join(dealt(placed), ["d1", "d2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of linked ones, the one with the smallest id."""
    linked = link_documents(docs.select("doc_id", "text")).where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(linked, F.col("doc_id") == F.col("_copy"), "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and near-copy component of every document."""
    return link_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
