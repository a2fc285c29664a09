"""Intermediate results and row keys shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.sources.sinks import staged


__all__ = ["read_table", "record_batches", "record_rows", "staged", "text_or_empty"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def record_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one after the other."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


_ARROW_TYPES = {"long": pa.int64(), "string": pa.string()}


def record_batches(rows: Iterable[tuple], columns: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of up to ``size`` rows; ``columns`` names them as in ``id long, name string``."""
    schema = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, columns.split(", "))])
    for part in batched(rows, size):
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*part), schema.types)], schema=schema)
