"""Each job against the plain-SQL statement of what it computes.

The statements run on DuckDB, so they check the Spark plans independently.
"""

from __future__ import annotations

import pytest

from storemix.plans import conversion, preparation, statements
from storemix.streaming import jobs as streams
from tests.conftest import data_dir, duckdb_rows, normalise

JOBS = {
    "identify_tickets": preparation.identify_tickets,
    "scan_ticket_period": preparation.scan_ticket_period,
    "publish_table": preparation.publish_comparable_dates,
    "ticket_lines_load": preparation.ticket_lines_load,
    "comparable_calendar_may_shift": conversion.comparable_calendar_may_shift,
    "scan_closed_months": conversion.scan_closed_months,
    "footfall_stream_daily_visitors": streams.footfall_stream_daily_visitors,
}


def test_every_statement_has_a_job():
    assert set(statements.names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, name):
    folder = data_dir("sf0.001")
    got = normalise(JOBS[name](spark, folder).collect())
    want = normalise(duckdb_rows(folder, statements.statement(name)))
    assert got == want


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement_on_odd_rows(spark, name):
    folder = data_dir("odd")
    got = normalise(JOBS[name](spark, folder).collect())
    want = normalise(duckdb_rows(folder, statements.statement(name)))
    assert got == want
