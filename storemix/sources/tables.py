"""Source tables: declared schemas, typed reads and period scans.

Each source is one Parquet dataset named after the table under a data
folder.  Reads select the declared columns with their declared types, so a
job fails early, naming the column, when a file lacks one, and Catalyst still
prunes every column a job does not use and pushes date filters to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storemix.session import last_closed_day

_L = T.LongType()
_D = T.DateType()
_S = T.StringType()
_M = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ticket_lines": _schema(
        ("dat_vte", _D), ("num_ett", _L), ("num_rgrpcli", _L), ("num_tic", _L),
        ("heu_tic", _L), ("num_cai", _L), ("num_typett", _L), ("num_bu", _L),
        ("num_typtrn", _L), ("num_cde", _L), ("num_ligcde", _L), ("num_bulvte", _L),
        ("num_art", _L), ("mnt_ttcdevbu", _M), ("mnt_ht", _M), ("mnt_mrg", _M),
        ("qte_art", _M)),
    "ticket_discounts": _schema(
        ("num_tic", _L), ("heu_tic", _L), ("dat_vte", _D), ("num_art", _L),
        ("num_artfils", _L), ("mnt_rem", _M)),
    "articles": _schema(
        ("num_art", _L), ("num_ray", _L), ("num_sray", _L), ("num_typ", _L),
        ("num_styp", _L), ("cod_ray", _L), ("cod_sray", _L), ("cod_typ", _L),
        ("cod_styp", _L), ("num_typart", _L), ("cod_gamart", _S), ("lib_art", _S)),
    "nomenclature_labels": _schema(
        ("niv", T.IntegerType()), ("numray", _L), ("codsray", _L), ("codtyp", _L),
        ("codstyp", _L), ("lib", _S)),
    "order_lines": _schema(
        ("num_trn", _L), ("num_ligtrn", _L), ("num_art", _L), ("num_ray", _L),
        ("num_rgrpcli", _L), ("num_ett", _L), ("num_ett_tic", _L), ("dat_trn", _D),
        ("dat_rtr", _D), ("top_web_retrait", _L), ("cod_offori", _S)),
    "sales_slips": _schema(
        ("num_trn", _L), ("num_art", _L), ("num_ray", _L), ("num_rgrpcli", _L),
        ("num_ett", _L), ("dat_trn", _D), ("cod_offori", _S)),
    "appointments": _schema(
        ("appointment_id", _L), ("customer_group_number", _L),
        ("appointment_begin_date", _D), ("calendar_sub_type", _S),
        ("appointment_canceled_flag", _L), ("appointment_status", _S)),
    "appointment_departments": _schema(("nom_du_rdv", _S), ("numrayon", _L)),
    "comparable_dates": _schema(("dat_ref", _D), ("dat_decalcalen", _D)),
    "store_day_checkouts": _schema(
        ("dat_vte", _D), ("num_ett", _L), ("num_bu", _L), ("nbr_pascai", _L)),
    "footfall": _schema(
        ("store_id", _S), ("date", _S), ("time", _S), ("zone_name", _S),
        ("enters", _L), ("exits", _L), ("recu_le", T.TimestampType())),
}

# Parts of the composite ticket id, in id order.
TICKET_ID_PARTS = ("dat_vte", "num_tic", "heu_tic", "num_cai", "num_ett", "num_typett", "num_bu")


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or holds it with another type."""


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select ``schema``'s columns from ``df`` with their declared types.

    Raises :class:`SchemaMismatch` naming every declared column ``df`` lacks.
    """
    present = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"{table}: missing declared column(s) {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``data_dir``, typed when it is declared."""
    df = spark.read.parquet(table_location(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema, name) if schema is not None else df


def check_files(spark: SparkSession, path: str, schema: T.StructType, table: str) -> None:
    """Raise :class:`SchemaMismatch` unless every file of ``path`` holds the declared columns.

    Reading a folder fills a column that one file lacks with nulls.  So one pass
    looks for files in which a declared column has no value at all, and only
    those files' own columns are then read.  Types must be the declared ones;
    Spark itself refuses files whose types differ from each other.
    """
    df = spark.read.option("mergeSchema", True).parquet(path)
    conform(df, schema, table)
    held = {f.name.lower(): f.dataType for f in df.schema}
    wrong = [f"{f.name} ({held[f.name.lower()].simpleString()})" for f in schema if held[f.name.lower()] != f.dataType]
    if wrong:
        raise SchemaMismatch(f"{table}: wrong type of declared column(s) {', '.join(wrong)}")
    values = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(n).alias(n) for n in schema.names])
    for row in values.where(F.least(*schema.names) == 0).select("file").toLocalIterator():
        conform(spark.read.parquet(row.file), schema, f"{table}, file {row.file}")


def load_ticket_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read till-line files, check the declared schema and split off bad ids.

    Returns ``(lines, quarantine)``: lines whose seven ticket-id parts are all
    present, and the others, unchanged.  Together they hold every input row
    exactly once per occurrence.  A file lacking a declared column, or holding
    it with another type, fails with :class:`SchemaMismatch`.
    """
    check_files(spark, path, SCHEMAS["ticket_lines"], "ticket_lines")
    raw = conform(spark.read.parquet(path), SCHEMAS["ticket_lines"], "ticket_lines")
    complete = F.lit(True)
    for part in TICKET_ID_PARTS:
        complete = complete & F.col(part).isNotNull()
    return raw.where(complete), raw.where(~complete)


def date_between(col: str | Column, start: dt.date | None, end: dt.date | None) -> Column:
    """Inclusive date range test; a null date fails it."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def scan_period(df: DataFrame, date_col: str, start: dt.date | None,
                end: dt.date | None) -> DataFrame:
    """Rows whose ``date_col`` lies in ``[start, end]``; repeats kept."""
    return df.where(date_between(date_col, start, end))


def scan_closed_months(df: DataFrame, date_col: str, start: dt.date,
                       as_of: dt.date) -> DataFrame:
    """Rows from ``start`` to the last day of the month before ``as_of``."""
    return scan_period(df, date_col, start, last_closed_day(as_of))
