"""Shared reads of the jobs: the product hierarchy and scoped, keyed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storemix.config import LineScope
from storemix.operators.products import product_display_labels, product_hierarchy
from storemix.operators.tickets import eligible_lines, identify_tickets
from storemix.sources.tables import read_table


def hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_hierarchy(read_table(spark, data_dir, "articles"),
                             read_table(spark, data_dir, "nomenclature_labels"))


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_display_labels(hierarchy(spark, data_dir))


def scoped_lines(spark: SparkSession, data_dir: str, scope: LineScope,
                 lines: DataFrame | None = None) -> DataFrame:
    """The folder's till lines in ``scope``, or those of ``lines`` if given."""
    return eligible_lines(read_table(spark, data_dir, "ticket_lines") if lines is None else lines,
                          hierarchy(spark, data_dir), scope)


def keyed_lines(spark: SparkSession, data_dir: str, scope: LineScope,
                keep: tuple[str, ...] = ("num_ray", "num_sray", "num_typ"),
                lines: DataFrame | None = None) -> DataFrame:
    return identify_tickets(scoped_lines(spark, data_dir, scope, lines), keep=keep)
