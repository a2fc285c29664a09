"""Small tables for the corpus operators' tests."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None, lang="en", source="web"):
    """A documents table of the given texts, numbered from 0 unless ids are given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def save_documents(docs, folder) -> str:
    """``docs`` written as the documents table of ``folder``."""
    docs.write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    return str(folder)
