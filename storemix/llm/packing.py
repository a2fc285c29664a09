"""Packing of tokenised documents into training sequences of even attention cost.

Documents are tokenised and cut into pieces no longer than a sequence.  Pieces
are dealt into groups of bounded size, and each group is packed by itself: its
pieces go, longest first, to the sequence with the lowest estimated cost that
still has room.  A piece that fits nowhere whole is cut to fill the gaps, so
a group leaves less than one sequence of padding.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.llm.staging import read_table

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Cost of a piece of n tokens:  n + QUADRATIC * n * n  (linear layers, then attention).
QUADRATIC = 1 / 1024
#: Characters of text per packing group; a group is packed in one task.
GROUP_CHARS = 4_000_000
#: Documents whose ids a worker holds at a time.
DOCUMENTS_AT_ONCE = 500
#: Words whose ids a worker remembers; it starts afresh beyond that.
CACHED_WORDS = 1_000_000

#: Stands between words that are encoded together.
MARK = "\x01"
#: Signs after a letter or digit at the end of a word form a token of their own.
_TAIL = re.compile(r"[.,;:!?#$%&*](?<=[^\W_].)[.,;:!?#$%&*]*(?=[ \n])")


class WordEncoder(dict):
    """Token ids of texts, remembered by word as packed little-endian integers.

    The tokenizer drops white space and never joins tokens across it, so a
    text's ids are its words' ids in turn.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # A control character between new words marks where each one's ids end.
        [self.mark_id] = self.tokenizer.encode(MARK, add_special_tokens=False).ids

    def token_ids(self, text: str) -> np.ndarray:
        """Ids of a text, without the places of its tokens, which take a third of the time to find."""
        [encoded] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, self.kind)

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, none of which holds the mark or a special token.

        The tokenizer's rules for signs, digits and accents leave words of plain
        letters alone, so those go to its vocabulary at once.
        """
        rest = []
        for word in words:
            if word.isascii() and word.isalpha():
                self[word] = array(self.kind.char, [token.id for token in self.model.tokenize(word)]).tobytes()
            else:
                rest.append(word)
        if rest:
            ids = self.token_ids(f" {MARK} ".join(rest))
            self.update(zip(rest, (part.tobytes() for part in _split(ids, self.mark_id)), strict=True))

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text or MARK in text:
            return self.token_ids(text)
        # The tokenizer lower-cases anyway; doing so first halves the distinct words.  Not with a
        # sigma, whose lower case depends on its neighbours here but not there.
        lower = text if "Σ" in text else text.lower()
        words = _TAIL.sub(r" \g<0>", lower).replace("\n", " ").split(" ")
        if len(self) >= CACHED_WORDS:
            self.clear()
        known = list(map(self.get, words))
        if None in known:
            self.learn(list({word for word, ids in zip(words, known) if ids is None}))
            known = map(self.__getitem__, words)
        return np.frombuffer(b"".join(known), self.kind)


def _split(ids: np.ndarray, mark: int) -> Iterator[np.ndarray]:
    """The parts of ``ids`` between the marks."""
    begin = 0
    for end in [*np.flatnonzero(ids == mark).tolist(), len(ids)]:
        yield ids[begin:end]
        begin = end + 1


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


PIECE = "doc_id long, start long, doc_tokens long, ids binary"


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, length: int, end_id: int) -> DataFrame:
    """Rows (doc_id, start, doc_tokens, ids) of every document, cut at multiples of ``length``."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer_file)
        end = np.array([end_id], code.kind)
        parts = (batch.slice(at, DOCUMENTS_AT_ONCE) for batch in batches for at in range(0, len(batch), DOCUMENTS_AT_ONCE))
        for batch in parts:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.concatenate([code.encode(text), end]) if text else end
                rows += [(doc_id, at, len(ids), ids[at:at + length].tobytes()) for at in range(0, len(ids), length)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], names=PIECE_NAMES) if rows \
                else pa.record_batch([pa.array([], t) for t in PIECE_TYPES], names=PIECE_NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE)


PIECE_NAMES = ["doc_id", "start", "doc_tokens", "ids"]
PIECE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places (piece, begin, end, sequence, offset) for pieces of the given lengths.

    Every piece is covered exactly once and no sequence exceeds ``capacity``.
    The number of sequences is the smallest that can hold all tokens.
    """
    count = math.ceil(int(lengths.sum()) / capacity)
    used, cost = np.zeros(count, np.int64), np.zeros(count)
    places = []
    for piece in np.argsort(-lengths, kind="stable"):
        begin, size = 0, int(lengths[piece])
        while begin < size:
            room = capacity - used
            fits = room >= size - begin
            chosen = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            end = min(size, begin + int(room[chosen]))
            places.append((int(piece), begin, end, chosen, int(used[chosen])))
            used[chosen] += end - begin
            cost[chosen] += (end - begin) * (1 + QUADRATIC * (end - begin))
            begin = end
    return places


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece: its document, place in document and sequence, and token ids.

    Without a tokenizer file, the word tokenizer of ``TOKENIZER_DIR`` is used.
    ``ids`` holds little-endian unsigned 32-bit integers.  A null or empty
    text is the end id alone.  Rows with equal or null ids are packed as
    separate documents.  An empty table gives no rows.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_CHARS))
    kind = encoder(tokenizer_file).kind

    def pack(table: pa.Table) -> pa.Table:
        pieces = [np.frombuffer(b, kind) for b in table["ids"].to_pylist()]
        places = assign(np.array([len(p) for p in pieces]), length)
        piece, begin, end, sequence, offset = (np.array(c, np.int64) for c in zip(*places))
        take = lambda name: table[name].to_numpy()[piece]
        first = table["group"][0].as_py() << 32
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(piece)), "start": take("start") + begin, "length": end - begin,
            "doc_tokens": take("doc_tokens"), "sequence_id": first + sequence, "offset": offset,
            "ids": pa.array([pieces[p][b:e].astype("<u4").tobytes() for p, b, e, _, _ in places], pa.binary())})

    pieces = tokenised_pieces(docs, tokenizer_file, length, end_id)
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))
    return grouped.groupBy("group").applyInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack_corpus(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Packed pieces of ``docs`` with a checksum in place of the ids."""
    return pack_documents(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_corpus(read_table(spark, folder, "documents"))
