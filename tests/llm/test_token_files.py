"""Stored tokens against the tokenizer's own, and searches against a scan."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from storemix.llm import token_files
from storemix.llm.token_files import WaveletMatrix
from tests.llm.helpers import documents, save_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["Hello, world! It's 2024...", None, "", " ", "\n", "a\n\nb", "end \n", "x  y   z\t w   v", "<|endoftext|> x<|endoftext|>",
         "nul\0 and\x1c\x1d sign\x85", "dots.., and !. marks?!\nNew (line) it's 5%. é É ﬁ İ 東京 ½ ²x áb.", "'s 's\n's we'll. I'm!",
         " lead\n", "\nfirst", "long text of words.\n" * 5000, *(f"document {i} " * i for i in range(1, 60))]


def expected(texts):
    tokenizer = Tokenizer.from_file(FILE)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 5000])
def test_matrix_equals_the_sequence(length):
    values = np.random.default_rng(length).zipf(1.3, length).clip(max=50_000).astype(np.uint16)
    matrix = WaveletMatrix.of(values, 16)
    assert (matrix.values() == values).all() and (matrix.at(range(length)) == values).all()
    for value in [0, 1, 7, 49_999, 65_535, 70_000, *values[:5].tolist()]:
        assert matrix.places(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value) == (values == value).sum()


def test_documents_come_back_in_order(spark, tmp_path):
    docs = documents(spark, TEXTS, ids=[3 * i for i in range(len(TEXTS))]).orderBy("n_chars")
    rows = token_files.tokenised_documents(spark, save_documents(docs, tmp_path)).collect()
    want, start = [], 0
    for i, ids in enumerate(expected(TEXTS)):
        want.append((3 * i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, rows)) == want


def test_searches_equal_a_scan(spark, tmp_path):
    path = f"{tmp_path}/files"
    token_files.write_token_files(documents(spark, TEXTS), path, FILE, shard_tokens=300)
    assert spark.read.parquet(path).count() > 5  # shards
    ids = expected(TEXTS)
    common = [t for t, _ in Counter(t for doc in ids for t in doc).most_common(3)]
    wanted = [*common, ids[0][0], 2, 40_000]
    want = sorted({(t, doc, place) for doc, tokens in enumerate(ids) for place, t in enumerate(tokens) if t in wanted})
    assert sorted(map(tuple, token_files.token_places(spark, path, wanted).collect())) == want
    totals = Counter(t for t, _, _ in want)
    assert {r.token: r.n for r in token_files.token_totals(spark, path, wanted).collect()} == {t: totals[t] for t in wanted}


def test_repeated_and_null_ids_clashing_columns_and_an_empty_table(spark, tmp_path):
    docs = documents(spark, ["same text", "same text", "other", None, "x"], ids=[1, 1, 1, None, None]).selectExpr("*", "1 as start", "2 as part")
    token_files.write_token_files(docs, f"{tmp_path}/some", FILE)
    rows = sorted(token_files.stored_documents(spark, f"{tmp_path}/some").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, 1, 1, 1]
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows])[:-1]]
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", FILE)
    assert token_files.stored_documents(spark, f"{tmp_path}/none").count() == 0
