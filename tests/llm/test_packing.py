"""Packed pieces hold every token of every document exactly once."""

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from storemix.llm import packing
from tests.llm.helpers import documents, save_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Hello, world! It's 2024...", None, "", " \n ", "a.b c). ΑΣ ΣΑΣ <|endoftext|> x<|ENDOFTEXT|>", "end.\x01 \x1c y z",
         "long text of words. " * 5000, "é É ﬁ İ $$$, ***\n!! ok***\n", *(f"document {i} " * i for i in range(1, 60))]


def test_pieces_cover_documents(spark, tmp_path):
    tokenizer = Tokenizer.from_file(FILE)
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in enumerate(TEXTS)}
    rows = packing.packed_documents(spark, save_documents(documents(spark, TEXTS), tmp_path)).collect()
    seen, used = {i: 0 for i in ids}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(piece.tobytes())
        seen[r.doc_id] += r.length
    assert seen == {i: len(v) for i, v in ids.items()}
    for r in sorted(rows, key=lambda r: r.offset):
        assert used.get(r.sequence_id, 0) == r.offset
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 4096 and len(used) == -(-sum(seen.values()) // 4096)


def test_costs_are_balanced():
    lengths = np.array([3000, 2900, 1000, 900, 100, 92])
    places = packing.assign(lengths, 4096)
    cost = np.zeros(2)
    for _, begin, end, sequence, _ in places:
        cost[sequence] += (end - begin) * (1 + packing.QUADRATIC * (end - begin))
    assert len(places) == len(lengths) and cost.max() / cost.min() < 1.1


def test_repeated_ids_and_empty_table(spark):
    docs = documents(spark, ["same text", "same text", None], ids=[1, 1, None]).selectExpr("*", "1 as start", "2 as ids")
    rows = packing.pack_documents(docs, FILE).collect()
    assert sorted(((r.doc_id or 0), r.length) for r in rows) == [(0, 1), (1, 3), (1, 3)]
    assert packing.pack_documents(docs.limit(0), FILE).count() == 0


def test_a_worker_holds_the_ids_of_few_documents_at_a_time(spark):
    class Documents:
        def select(self, *columns):
            return self

        def mapInArrow(self, make, columns):
            return make

    make = packing.tokenised_pieces(Documents(), FILE, 8, 2)
    parts = list(make([pa.record_batch({"doc_id": list(range(1200)), "text": ["some words"] * 1199 + [None]})]))
    assert len(parts) > 1 and max(map(len, parts)) <= 600
    assert [i for part in parts for i in part["doc_id"].to_pylist()] == list(range(1200))
