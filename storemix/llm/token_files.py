"""Token ids of a corpus in compressed files that can be searched without unpacking them.

Documents are tokenised in the order of their ids and cut into shards of some
million tokens.  Each shard is one Parquet file with one row, so Spark writes,
retries and commits it like any other output.  It holds the shard's documents
and a wavelet matrix of their tokens: one plane of bits per binary digit of
the ids, highest first, in which the tokens are sorted by the digits before.
Counts of ones before every block of bits make each plane answer how many
ones stand before a place (rank) and where the n-th one stands (select).  That
is enough to read any token, count an id and find where it occurs.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.llm.staging import read_table
from storemix.session import work_dir

END_ID = 2
#: A shard is closed once it holds this many tokens; a document is never cut.
SHARD_TOKENS = 1 << 22
#: Bits between two stored counts of ones.
BLOCK = 512
#: Words whose ids a worker remembers; it starts afresh beyond that.
CACHED_WORDS = 1_000_000


@dataclass
class WaveletMatrix:
    """Integers below ``2 ** len(planes)`` with access, counting and occurrence lookup."""

    length: int
    planes: np.ndarray  # packed bits: a row per binary digit, padded to whole blocks
    zeros: np.ndarray   # number of zeros in each plane
    ones: np.ndarray    # ones before each block of each plane

    @classmethod
    def of(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        length = len(values)
        planes = np.zeros((bits, -(-length // BLOCK) * BLOCK // 8), np.uint8)
        zeros = np.zeros(bits, np.int64)
        for level in range(bits):
            is_one = (values & values.dtype.type(1 << (bits - 1 - level))) != 0
            packed = np.packbits(is_one)
            planes[level, :len(packed)] = packed
            low = values[~is_one]
            zeros[level] = len(low)
            values = np.concatenate([low, values[is_one]])
        return cls(length, planes, zeros, cls.counts(planes))

    @staticmethod
    def counts(planes: np.ndarray) -> np.ndarray:
        """Ones before each block, and in all, of each plane."""
        held = np.bitwise_count(planes).reshape(len(planes), -1, BLOCK // 8).sum(axis=2, dtype=np.uint32)
        return np.pad(np.cumsum(held, axis=1, dtype=np.uint32), ((0, 0), (1, 0)))

    def values(self) -> np.ndarray:
        """All integers in order, sorted back plane by plane."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.length, kind)
        for level in reversed(range(len(self.planes))):
            is_one = np.unpackbits(self.planes[level], count=self.length).view(bool)
            above = np.empty_like(values)
            above[~is_one] = values[:self.zeros[level]]
            above[is_one] = values[self.zeros[level]:] | kind(1 << (len(self.planes) - 1 - level))
            values = above
        return values

    def _bits(self, level: int, block: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.planes[level].reshape(-1, BLOCK // 8)[block], axis=-1)

    def _rank(self, level: int, places: np.ndarray) -> np.ndarray:
        """Ones before each place of a plane."""
        block = np.minimum(places // BLOCK, self.ones.shape[1] - 2)
        before = np.arange(BLOCK) < (places - block * BLOCK)[:, None]
        return self.ones[level][block] + (self._bits(level, block) & before).sum(axis=1, dtype=np.int64)

    def _select(self, level: int, digit: int, nth: np.ndarray) -> np.ndarray:
        """Place of the n-th (from 0) bit equal to ``digit`` in a plane."""
        before = self.ones[level].astype(np.int64)
        if not digit:
            before = np.arange(len(before)) * BLOCK - before
        block = np.searchsorted(before, nth, side="right") - 1
        found = np.cumsum(self._bits(level, block) == digit, axis=1)
        return block * BLOCK + np.argmax(found > (nth - before[block])[:, None], axis=1)

    def at(self, places: Sequence[int]) -> np.ndarray:
        """The integers at some places."""
        places = np.asarray(places, np.int64)
        out = np.zeros(len(places), np.int64)
        for level in range(len(self.planes)):
            is_one = self._bits(level, places // BLOCK)[np.arange(len(places)), places % BLOCK]
            ones = self._rank(level, places)
            places = np.where(is_one, self.zeros[level] + ones, places - ones)
            out = out * 2 + is_one
        return out

    def _range(self, value: int) -> tuple[int, int]:
        """Where the copies of ``value`` stand once sorted by all digits."""
        ends = np.array([0, self.length])
        if not self.length or value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._rank(level, ends)
            ends = self.zeros[level] + ones if value >> (len(self.planes) - 1 - level) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, value: int) -> int:
        """How often ``value`` occurs."""
        begin, end = self._range(value)
        return end - begin

    def places(self, value: int) -> np.ndarray:
        """Where ``value`` occurs, in ascending order."""
        found = np.arange(*self._range(value))
        for level in reversed(range(len(self.planes))):
            digit = value >> (len(self.planes) - 1 - level) & 1
            found = self._select(level, digit, found - self.zeros[level] if digit else found)
        return found


#: Signs after a letter or digit at the end of a word form a token of their own.
_TAIL = re.compile(r"[.,;:!?#$%&*](?<=[^\W_].)[.,;:!?#$%&*]*(?=[ \n])")


class TextEncoder(dict):
    """Token ids of texts, remembered by word as packed little-endian integers.

    The tokenizer first cuts a text before every space that a word follows,
    around a line break between words, and after the last letter of a word.
    Cutting there beforehand leaves the ids as they are.  Texts with other runs
    of white space, or with special tokens, go to the tokenizer whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.bits = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self.kind = np.dtype("<u2" if self.bits <= 16 else "<u4")
        # The model reads bytes as signs: printable ones as themselves, the others as signs from 256 on.
        signs = sorted(pre_tokenizers.ByteLevel.alphabet())
        others = sorted(set(range(256)) - set(map(ord, signs)))
        self.signs = dict(zip(others, signs[-len(others):]))

    def __missing__(self, word: str) -> bytes | None:
        """Ids of a part of a text; None if they depend on what stands beside it."""
        if len(self) >= CACHED_WORDS:
            self.clear()
        bare = word.removeprefix(" ")
        if bare.isalpha():
            ids = [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(self.signs))]
        elif word in ("", "\n") or bare and bare == word.strip():
            ids = self.whole(word)
        else:
            ids = None
        self[word] = packed = None if ids is None else np.array(ids, self.kind).tobytes()
        return packed

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> np.ndarray:
        if "<|" not in text and "\0" not in text and "\n\n" not in text:
            parts = _TAIL.sub("\0\\g<0>", text).replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
            ids = list(map(self.__getitem__, parts))
            if None not in ids:
                return np.frombuffer(b"".join(ids), self.kind)
        return np.array(self.whole(text), self.kind)


SHARD = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                   ("lengths", pa.list_(pa.int64())), ("planes", pa.binary()), ("zeros", pa.list_(pa.int64())),
                   ("ones", pa.binary())])
SHARD_COLUMNS = ("part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, planes binary, "
                 "zeros array<long>, ones binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the tokens of ``docs`` to a new folder, in ascending order of doc_id.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows with equal or null ids are documents of their own, in the order of
    their texts' hashes, null ids first.  An empty table gives an empty folder
    of files.  Other columns are left out.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], encoder.kind)
        doc_ids, tokens, held = [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(tokens), encoder.bits)
            row = [part, first, held, doc_ids, [len(t) for t in tokens], matrix.planes.tobytes(), matrix.zeros.tolist(),
                   matrix.ones.tobytes()]
            return pa.record_batch([pa.array([value], kind) for value, kind in zip(row, SHARD.types)], schema=SHARD)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                doc_ids.append(doc_id)
                tokens.append(np.concatenate([encoder.encode(text), end]) if text else end)
                held += len(tokens[-1])
                if held >= shard_tokens:
                    yield shard()
                    doc_ids, tokens, first, held = [], [], first + held, 0
        if tokens:
            yield shard()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(shards, SHARD_COLUMNS).write.option("maxRecordsPerFile", 1).parquet(path))


_encoders: dict[str, TextEncoder] = {}


def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def _stored(shards: pa.RecordBatch) -> Iterator[tuple[dict, WaveletMatrix]]:
    """The shards of a batch, each with its matrix over the stored bytes."""
    for at in range(len(shards)):
        row = {name: shards[name][at] for name in shards.schema.names}
        zeros = np.array(row["zeros"].as_py(), np.int64)
        planes, ones = (np.frombuffer(row[name].as_buffer(), kind).reshape(len(zeros), -1)
                        for name, kind in (("planes", np.uint8), ("ones", np.uint32)))
        yield row, WaveletMatrix(row["n_tokens"].as_py(), planes, zeros, ones)


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, ids) of every stored document.

    ``start`` is the number of tokens of all documents before it.  ``ids``
    holds little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    # One total per partition of the writing job, not per shard or document.
    totals = sorted(map(tuple, shards.groupBy("part").agg(F.sum("n_tokens")).collect()))
    starts = dict(zip([part for part, _ in totals], accumulate((n for _, n in totals), initial=0)))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, matrix in _stored(batch):
                ends = np.cumsum(row["lengths"].values.to_numpy())
                begins = np.concatenate([[0], ends[:-1]])
                data = matrix.values().astype("<u4").tobytes()
                ids = pa.array([data[4 * b:4 * e] for b, e in zip(begins.tolist(), ends.tolist())], pa.binary())
                start = begins + row["first"].as_py() + starts[row["part"].as_py()]
                yield pa.record_batch([row["doc_ids"].values, pa.array(start), ids], names=["doc_id", "start", "ids"])

    return shards.mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_places(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """Rows (token, doc_id, place) for every occurrence of some token ids.

    ``place`` counts from 0 within the document.  The shards' planes are
    searched, not unpacked.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, matrix in _stored(batch):
                ends = np.cumsum(row["lengths"].values.to_numpy())
                for token in set(tokens):
                    found = matrix.places(token)
                    doc = np.searchsorted(ends, found, side="right")
                    begins = np.concatenate([[0], ends])[doc]
                    yield pa.record_batch([pa.array(np.full(len(found), token)), row["doc_ids"].values.take(pa.array(doc)),
                                           pa.array(found - begins)], names=["token", "doc_id", "place"])

    return spark.read.schema(SHARD_COLUMNS).parquet(path).mapInArrow(search, "token long, doc_id long, place long")


def token_totals(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """Rows (token, n): how often each of some token ids occurs in all files."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in _stored(batch):
                yield pa.record_batch([pa.array(list(tokens), pa.int64()), pa.array(map(matrix.count, tokens), pa.int64())],
                                      names=["token", "n"])

    return (spark.read.schema(SHARD_COLUMNS).parquet(path).mapInArrow(count, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents, read them back and return each one's place and checksum."""
    path = f"{work_dir(spark)}/token-files/{uuid.uuid4().hex}"
    write_token_files(read_table(spark, folder, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return stored_documents(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
