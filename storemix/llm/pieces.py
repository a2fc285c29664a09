"""SentencePiece encoding, decoding and token counts on one weighted transducer.

The model's pieces, its white-space rule and its byte fallback are compiled
into a transducer; models that also rewrite characters are refused.  Composed with a text it gives a lattice whose arcs are the
pieces that match somewhere; the shortest path through it is the encoding.
The model at hand merges pairs of pieces by rank.  Its encoding is the one path
on which no two neighbours would have been merged otherwise, so an arc that
breaks this rule weighs infinity and any other weighs one.

Paths never cross the start of a word, so a text is encoded word by word.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.llm.staging import read_table

SPACE = "▁"  # stands for a space in pieces
#: Words that a worker remembers; it starts afresh beyond that.
CACHED_WORDS = 500_000
#: Pairs of pieces whose weight a worker remembers.
CACHED_PAIRS = 2_000_000
#: Texts whose new words are put into one trie.
TRIE_TEXTS = 1000
#: Path to the start of a word: no tokens, no piece.
WORD_START = (0, -1, 0)
#: A text that only models without rules of their own leave as it is.
PROBE = " A  ﬁ\t① e\u0301 "


class PieceTransducer:
    """Pieces of a model as an automaton, and the weights of following one with another.

    Characters without a piece of their own have numbers from ``byte_arcs`` on;
    they are written as bytes.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        if model.normalize(PROBE) != SPACE + PROBE.replace(" ", SPACE):
            raise ValueError(f"{model_file} changes texts before it encodes them, which is not supported")
        every = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        self.pieces = {i: model.id_to_piece(i) for i in every
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.rank = {piece: -model.get_score(i) for i, piece in self.pieces.items()}
        self.text = [b""] * len(every)
        for i, piece in self.pieces.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        self.byte_arcs = len(every)
        #: States by the characters of a piece from its last to its first; "" leads to the piece's id.
        self.arcs: dict = {}
        for i, piece in self.pieces.items():
            state = self.arcs
            for char in reversed(piece):
                state = state.setdefault(char, {})
            state[""] = i
        self.apart: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` merged pair by pair, the best-ranked pair first."""
        parts, rank = list(text), self.rank
        ranks = [rank.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < math.inf:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            for k in (i - 1, i):  # only the pairs with the new part have changed
                if 0 <= k < len(ranks):
                    ranks[k] = rank.get(parts[k] + parts[k + 1], math.inf)
        return parts

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``, which is -1 at the start of the word."""
        if len(self.apart) >= CACHED_PAIRS:
            self.apart.clear()
        pair = [self.pieces.get(i) or chr(i - self.byte_arcs) for i in (left, right) if i >= 0]
        known = self.apart[left, right] = self.merged("".join(pair)) == pair
        return known

    def step(self, word: str, end: int, paths: list[tuple[int, int, int]]) -> tuple[int, int, int]:
        """Shortest path (tokens, last piece, its start) to position ``end``, given those to all earlier ones.

        Merging has one outcome, so a single arc into ``end`` has a finite
        weight, and the search stops there.
        """
        state, start, found = self.arcs, end, []
        while start and (state := state.get(word[start - 1])) is not None:
            start -= 1
            if "" in state:
                found.append((start, state[""]))
        if not found or found[0][0] < end - 1:
            found.insert(0, (end - 1, self.byte_arcs + ord(word[end - 1])))
        apart = self.apart
        while found:
            start, piece = found.pop()
            tokens, last, _ = paths[start]
            fits = apart.get((last, piece))
            if fits or fits is None and self.stays_apart(last, piece):
                break
        return tokens + (1 if piece < self.byte_arcs else len(self.byte_ids(piece))), piece, start

    def byte_ids(self, arc: int) -> list[int]:
        """Ids of the bytes of a character without a piece."""
        return [self.bytes[b] for b in chr(arc - self.byte_arcs).encode("utf-8", "replace")]

    def ids_of(self, paths: list[tuple[int, int, int]]) -> list[int]:
        """Ids on the shortest path to the last position of ``paths``."""
        out, end = [], len(paths) - 1
        while end:
            _, piece, end = paths[end]
            if piece < self.byte_arcs:
                out.append(piece)
            else:
                out += reversed(self.byte_ids(piece))
        return out[::-1]

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the ids, without the space that encoding puts before it."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def words_of(text: str) -> list[str]:
    """Parts of a text between which no piece reaches: words with the spaces before them."""
    if not text:
        return []
    marked = SPACE + text.replace(" ", SPACE)
    if SPACE * 2 not in marked:
        return [SPACE + w for w in marked.split(SPACE)[1:]]
    parts, run = [], ""
    for word in marked.split(SPACE)[1:]:
        run += SPACE
        if word:
            parts.append(run + word)
            run = ""
    return parts + [run] if run else parts


_transducers: dict[str, PieceTransducer] = {}


def transducer(model_file: str) -> PieceTransducer:
    """The worker's transducer of a model file, kept between tasks."""
    if model_file not in _transducers:
        _transducers[model_file] = PieceTransducer(model_file)
    return _transducers[model_file]


def word_paths(words: Iterable[str], fst: PieceTransducer) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Every word with the shortest paths to its positions, found once for every prefix that words share.

    Sorted words visit their trie depth first: the paths to the positions that
    a word has in common with the one before it are still at hand.  The list
    of paths is used again for the next word.
    """
    before, paths = "", [WORD_START]
    for word in sorted(words):
        shared = len(os.path.commonprefix([before, word]))
        del paths[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            paths.append(fst.step(word, end, paths))
        yield word, paths
        before = word


def trie_counts(words: Iterable[str], fst: PieceTransducer) -> dict[str, int]:
    """Tokens of each word."""
    return {word: paths[-1][0] for word, paths in word_paths(words, fst)}


def trie_codes(words: Iterable[str], fst: PieceTransducer) -> dict[str, bytes]:
    """Ids of each word as packed 32-bit integers."""
    return {word: array("i", fst.ids_of(paths)).tobytes() for word, paths in word_paths(words, fst)}


def texts_with_words(batches: Iterable[pa.RecordBatch], known: dict, learn: Callable[[set[str]], dict]) \
        -> Iterator[tuple[pa.RecordBatch, list[list[str] | None]]]:
    """Parts of the batches with the words of their texts, once ``known`` holds what ``learn`` says of each word."""
    for batch in batches:
        for at in range(0, len(batch), TRIE_TEXTS):
            part = batch.slice(at, TRIE_TEXTS)
            texts = [None if t is None else words_of(t) for t in part["text"].to_pylist()]
            if len(known) >= CACHED_WORDS:
                known.clear()
            known |= learn({w for words in texts for w in words or () if w not in known})
            yield part, texts


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Rows (doc_id, ids, decoded), one per row of ``docs``.

    A null text gives nulls, an empty one no ids and an empty text.  Repeated
    rows and null ids each get their own row, other columns play no part, and
    an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = transducer(model_file)
        codes: dict[str, bytes] = {}
        for part, texts in texts_with_words(batches, codes, lambda words: trie_codes(words, fst)):
            ids = [None if words is None else np.frombuffer(b"".join(map(codes.__getitem__, words)), "i4") for words in texts]
            decoded = [None if i is None else fst.decode(i.tolist()) for i in ids]
            yield pa.record_batch([part["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                                  names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Rows (doc_id, n_tokens), one per row of ``docs``.

    Null and empty texts have 0 tokens.  Repeated rows and null ids each get
    their own row, other columns play no part, and an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = transducer(model_file)
        counts: dict[str, int] = {}
        for part, texts in texts_with_words(batches, counts, lambda words: trie_counts(words, fst)):
            totals = [sum(map(counts.__getitem__, words or ())) for words in texts]
            yield pa.record_batch([part["doc_id"], pa.array(totals, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long")


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_pieces(read_table(spark, folder, "documents"), default_model())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), default_model())
