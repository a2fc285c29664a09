"""Store retail analytics on Spark.

The package turns till receipts, customer orders, sales slips, appointments,
people-counter feeds and customer snapshots into the monthly marts and
reports a store network runs on:

* sale-type marts: how much of each month's business is self-service,
  staff-assisted or project selling, per store, department and
  sub-department;
* basket associations: which product types are bought together, when, and
  in which stores;
* intraday KPIs: net tickets and revenue per store and quarter hour;
* footfall conversion: what share of visitors buy, against the comparable
  day of the previous year;
* store attractiveness: who buys (private or trade, new or returning) and
  across how many departments.

Every operator is a function from DataFrames to DataFrames built from
built-in Spark expressions, so Catalyst plans, prunes and pushes down the
work; only the sinks and the job runners in :mod:`storemix.plans` trigger
actions.
"""

__version__ = "0.1.0"
