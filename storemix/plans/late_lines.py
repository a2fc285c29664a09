"""Published monthly sale types, and their refresh when till lines arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.config import marts_v1
from storemix.operators import late_lines as ops
from storemix.operators.sale_types import ticket_sale_types
from storemix.plans.sale_types import regrouped_staging
from storemix.session import run_date
from storemix.sources.sinks import publish_table, read_published, replace_partitions, staged

MONTHLY_TABLE = "monthly_sale_types"
#: Figures with the ticket counts that later refreshes add to.
FIGURES_TABLE = "monthly_sale_type_figures"


def _tickets(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    return ticket_sale_types(regrouped_staging(spark, data_dir, marts_v1(run_date(spark)), lines))


def publish_monthly_sale_types(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    """Publish tickets and revenue per month, store and sale type of all ``lines``.

    Orders, slips, appointments and articles are read from ``data_dir``.
    """
    figures = publish_table(ops.add_figures(ops.monthly_figures(_tickets(spark, data_dir, lines))), FIGURES_TABLE)
    return replace_partitions(ops.shown(figures), MONTHLY_TABLE, "mois")


def add_late_lines(spark: SparkSession, data_dir: str, lines: DataFrame, late: DataFrame) -> DataFrame:
    """Bring the published table up to date with ``late`` lines, replacing only months that change.

    ``lines`` are those published before, without the late ones.  Returns the
    table with the column ``remplace``, which marks the replaced months.
    """
    late_mark = F.lit(True).alias("_late")
    every = lines.select("*", F.lit(False).alias("_late")).unionByName(late.select("*", late_mark))
    touched = staged(ops.touched_lines(every, late), "touched-lines")
    gained = ops.monthly_figures(_tickets(spark, data_dir, touched))
    lost = ops.monthly_figures(_tickets(spark, data_dir, touched.where("not _late")), sign=-1)
    before = read_published(spark, FIGURES_TABLE)
    after = publish_table(ops.add_figures(before, gained, lost), FIGURES_TABLE)
    # There are as many months as the table has partitions.
    months = [r.mois for r in ops.changed_months(ops.shown(before), ops.shown(after)).collect()]
    replaced = F.col("mois").isin(months)
    table = replace_partitions(ops.shown(after).where(replaced), MONTHLY_TABLE, "mois", months)
    return table.withColumn("remplace", replaced)
