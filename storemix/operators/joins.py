"""Join helpers: null-key bypasses.

Joins whose left side has many rows that can never match: most till lines
have no order number, many are anonymous, and so on.  Under plain equality
a row with a null key never matches, yet a shuffled join would still send
all of them to the one partition of the null key, making one task as large
as a third of the data.  :func:`left_join_present` gives each such row a
salt (a hash of the row, from 1 to ``spread``) as an extra join key while
every matchable row and every right-hand row carry salt 0: the rows that
cannot match spread over all partitions and still never match, in a single
join with no second pass over the input.  The salt is computed from the row
itself, so a recomputed task sends every row where it went before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def left_join_present(left: DataFrame, right: DataFrame, condition: Column,
                      left_keys: Sequence[str], how: str = "left",
                      must_hold: Column | None = None, spread: int = 1024) -> DataFrame:
    """``left.join(right, condition, how)`` for ``how`` in left / left_anti.

    ``left_keys`` are the left columns the condition compares with plain
    equality; rows with a null in any of them, or failing ``must_hold``,
    cannot match and are spread over ``spread`` salts.  Column names of the
    two sides must not clash.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    can_match = _all_present(left_keys)
    if must_hold is not None:
        can_match = can_match & F.coalesce(must_hold, F.lit(False))
    salt = (F.when(can_match, F.lit(0))
            .otherwise(F.pmod(F.hash(*[F.col(c) for c in left.columns]), F.lit(spread)) + 1))
    salted = left.withColumn("_join_salt", salt)
    # pmod(hash, 1) is always 0 but is not constant-folded, so the salt stays a join key.
    anchored = right.withColumn("_join_salt_r",
                                F.pmod(F.hash(*[F.col(c) for c in right.columns]), F.lit(1)))
    joined = salted.join(anchored, condition & (F.col("_join_salt") == F.col("_join_salt_r")), how)
    return joined.drop("_join_salt", "_join_salt_r")


def deal_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by ``keys`` into the session's number of shuffle partitions.

    Without a number Spark merges partitions up to a size that suits one
    operator.  Steps that sum, sort and join the rows of a partition in one task
    hold them several times, and would write most of them to disk in between.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
