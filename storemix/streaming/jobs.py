"""Streaming jobs: daily visitors, quarter-hour KPIs and till closings.

All read their fact table as a file stream with a checkpoint: on restart, Spark
resumes from the last committed micro-batch, so no file is counted twice or
lost, and the arrival order of files does not matter.  The first two keep a
stateful aggregation.

* Visitors: the state is one running sum per store and day (bounded by
  stores x days, not by feed rows).  Late rows (up to weeks after their day)
  and resent rows simply update their day.
* Quarter-hour KPIs: a ticket's sign depends on all its lines, so the state
  holds each ticket's running sums; the KPIs are re-derived from those
  totals at every micro-batch, so a ticket whose lines arrive apart is
  signed by its complete sum.
* Till closings: a stream that never ends would hold ever more tickets, so
  nothing is kept in memory.  The tickets lie in a table parted by week; a
  micro-batch reads, corrects and closes only the weeks of its own lines,
  however late they come.

Each micro-batch publishes its result anew, and readers see the newest complete
one, so replaying a batch after a failure gives the same table.  Checkpoints
and tables live under the shared work folder, keyed by the source path, so two
sources never share state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.config import IntradayParams, intraday_scope
from storemix.functions import signed_count
from storemix.operators import closings, conversion, intraday
from storemix.operators.products import product_hierarchy
from storemix.operators.tickets import eligible_lines, identify_tickets
from storemix.session import work_dir
from storemix.sources.sinks import publish_table, read_partitions, read_published, replace_partitions, staged
from storemix.sources.tables import SCHEMAS, read_table

VISITORS_TABLE = "footfall_daily_visitors"
KPI_TABLE = "ticket_quarter_hour_kpis"
CLOSINGS_TABLE = "till_day_closings"


def stream_location(data_dir: str, name: str) -> str:
    """Path pattern matching exactly the dataset of table ``name`` (file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _table(job: str, source: str, params: object = "") -> str:
    """Name of a job's table; each source and each set of parameters has its own."""
    return f"{job}_{hashlib.sha1(f'{source}\n{params!r}'.encode()).hexdigest()[:12]}"


def _run(stream: DataFrame, table: str, write_batch: Callable[[DataFrame, int], None], mode: str = "complete") -> None:
    """Pass all input that has not been seen yet to ``write_batch``."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(write_batch)
             .option("checkpointLocation", f"{work_dir(stream.sparkSession)}/streams/{table}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _published(aggregate: DataFrame, table: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Publish ``finish`` of the complete aggregate after each micro-batch, and return the newest table."""
    _run(aggregate, table, lambda batch, _: publish_table(finish(batch), table))
    spark = aggregate.sparkSession
    try:
        return read_published(spark, table)
    except FileNotFoundError:  # no input yet
        return spark.createDataFrame([], finish(aggregate).schema)


def daily_visitors_stream(spark: SparkSession, source: str) -> DataFrame:
    """Visitors per store and day from the counter feed at ``source``.

    Processes every file not yet seen, then returns the running daily table
    (``count_date``, ``entity_number``, ``nb_visiteurs``).
    """
    feed = spark.readStream.schema(SCHEMAS["footfall"]).parquet(source)
    typed = conversion.type_footfall(feed)
    daily = (typed.groupBy("count_date", "entity_number")
             .agg(F.sum(F.coalesce(F.col("enters"), F.lit(0))).cast("bigint")
                  .alias("nb_visiteurs")))
    return _published(daily, _table(VISITORS_TABLE, source))


def quarter_hour_kpis_stream(spark: SparkSession, source: str, articles: DataFrame,
                             labels: DataFrame, params: IntradayParams = IntradayParams()
                             ) -> DataFrame:
    """Quarter-hour store KPIs from the till lines at ``source``.

    ``articles`` and ``labels`` are static tables joined to the stream.
    Returns the KPI table once every available file is processed.
    """
    lines = spark.readStream.schema(SCHEMAS["ticket_lines"]).parquet(source)
    scoped = eligible_lines(lines, product_hierarchy(articles, labels),
                            intraday_scope(params.start, params.end))
    keyed = identify_tickets(scoped, keep=("heu_tic",))
    clocked = intraday.with_clock(keyed.where(F.col("entity_number").isin(list(params.stores))))
    clocked = clocked.where(F.col("hour").between(params.first_hour, params.last_hour))
    tickets = (clocked.groupBy("entity_number", "customer_sale_date", "customer_sale_id",
                               "clock", "hour", "minute")
               .agg(F.sum("ca_ttc").alias("ca_ttc"), F.sum("qte").alias("qte")))

    def finish(batch: DataFrame) -> DataFrame:
        signed = batch.withColumn("cpt_tic", signed_count("ca_ttc"))
        return intraday.quarter_hour_kpis(signed, params.minutes)

    return _published(tickets, _table(KPI_TABLE, source, params), finish)


def till_closings_stream(spark: SparkSession, source: str) -> DataFrame:
    """Closing report per till and day from the till lines at ``source``, once every available file is processed."""
    table = _table(CLOSINGS_TABLE, source)
    tickets_table = f"{table}_tickets"

    week = F.trunc("dat_vte", "week")

    def close_weeks(lines: DataFrame, batch_id: int) -> None:
        new = staged(closings.till_tickets(lines).withColumn("batch", F.lit(batch_id)).withColumn("semaine", week), "till-tickets")
        weeks = [r.semaine for r in new.select("semaine").distinct().collect()]
        touched = F.col("semaine").isin(weeks)
        try:
            # A batch that is replayed after a failure takes the place of its first attempt.
            before = read_partitions(new.sparkSession, tickets_table).where(touched & (F.col("batch") != batch_id))
        except FileNotFoundError:
            before = new.limit(0)
        tickets = replace_partitions(new.unionByName(before).hint("rebalance", "semaine"), tickets_table, "semaine", weeks)
        closed = closings.till_day_closings(tickets.where(touched)).withColumn("semaine", week)
        replace_partitions(closed.hint("rebalance", "semaine"), table, "semaine", weeks)

    lines = spark.readStream.schema(SCHEMAS["ticket_lines"]).parquet(source)
    _run(lines, table, close_weeks, mode="append")
    try:
        return read_partitions(spark, table).drop("semaine")
    except FileNotFoundError:  # no input yet
        return closings.till_day_closings(closings.till_tickets(spark.createDataFrame([], SCHEMAS["ticket_lines"])))


def footfall_stream_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily visitors over the ``footfall`` table of ``data_dir``."""
    return daily_visitors_stream(spark, stream_location(data_dir, "footfall"))


def ticket_stream_quarter_hour_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming quarter-hour KPIs over the ``ticket_lines`` table of ``data_dir``."""
    return quarter_hour_kpis_stream(spark, stream_location(data_dir, "ticket_lines"),
                                    read_table(spark, data_dir, "articles"),
                                    read_table(spark, data_dir, "nomenclature_labels"))


def till_day_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming till closings over the ``ticket_lines`` table of ``data_dir``."""
    return till_closings_stream(spark, stream_location(data_dir, "ticket_lines"))
