"""Encoding against the tokenizer library, exact round trips, and token counts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from storemix.llm import pieces
from tests.llm.helpers import documents, save_documents

TEXTS = ["Hello world, how are you?", " a  b\n c", "", None, "   ", "a   ", "é𝄞﷽ ①\x00 ▁x", "naïve Größe 12345 𝒳", "a" * 300,
         "".join(random.Random(1).choices("abcdehinorst .,\n", k=20_000))]


def test_ids_equal_the_library_and_decode_to_the_text(spark, tmp_path):
    model = SentencePieceProcessor(model_file=pieces.default_model())
    folder = save_documents(documents(spark, TEXTS), tmp_path)
    rows = {r.doc_id: r for r in pieces.encoded_documents(spark, folder).collect()}
    counts = {r.doc_id: r.n_tokens for r in pieces.document_token_counts(spark, folder).collect()}
    assert len(rows) == len(counts) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = None if text is None else model.encode(text)
        assert rows[i].ids == ids and counts[i] == len(ids or [])
        assert rows[i].decoded == (None if text is None else text.replace("▁", " "))


def test_models_with_a_normaliser_are_refused(tmp_path):
    """The model at hand with the rule that spaces at the ends are removed."""
    with open(pieces.default_model(), "rb") as file:
        plain = file.read()
    # The last settings of a model file win: normalizer_spec (field 3) with remove_extra_whitespaces (field 4) on.
    changed = tmp_path / "changed.model"
    changed.write_bytes(plain + bytes([3 << 3 | 2, 2, 4 << 3, 1]))
    with pytest.raises(ValueError, match="changes texts"):
        pieces.PieceTransducer(str(changed))


def test_repeated_ids_and_empty_table(spark):
    docs = documents(spark, ["one two", "one two"], ids=[None, None]).selectExpr("*", "1 as ids", "2 as n_tokens")
    assert [r.n_tokens for r in pieces.count_tokens(docs, pieces.default_model()).collect()] == [2, 2]
    assert pieces.encode_pieces(docs.limit(0), pieces.default_model()).count() == 0
