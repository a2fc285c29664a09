"""Column expressions shared by the operators.

All of them are compositions of built-in functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ticket_id(date: str | Column, *parts: str | Column) -> Column:
    """Composite ticket id: ``yyyyMMdd~part~part...``.

    Numbers print as plain unpadded integers, and the id is null when any
    part is null (``concat`` propagates nulls).
    """
    pieces: list[Column] = [F.date_format(_c(date), "yyyyMMdd")]
    for p in parts:
        pieces += [F.lit("~"), _c(p).cast("string")]
    return F.concat(*pieces)


def signed_count(amount_sum: str | Column) -> Column:
    """+1 for a sale, -1 for a refund: +1 when the summed revenue is >= 0.

    A null sum is not >= 0 and counts -1.
    """
    return F.when(_c(amount_sum) >= 0, F.lit(1)).otherwise(F.lit(-1)).cast("int")


def any_flag(condition: Column) -> Column:
    """Aggregate: 1 when any row of the group satisfies ``condition``, else 0."""
    return F.max(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("int")


def month_start(date: str | Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_c(date), "month")


def capitalize_words(text: str | Column) -> Column:
    """Each space-separated word with its first character upper case and the
    rest lower case; other characters kept."""
    return F.initcap(_c(text))


def clock_parts(hhmmss: str | Column) -> tuple[Column, Column, Column]:
    """Decode an ``HHMMSS`` integer with no leading zero.

    The value is printed, left-padded with zeros and cut to its last six
    characters; hour, minute and second are characters 1-2, 3-4 and 5-6.
    Returns ``(text, hour, minute)`` where ``text`` is the six characters.
    """
    text = F.substring(F.concat(F.lit("000000"), _c(hhmmss).cast("string")), -6, 6)
    hour = F.substring(text, 1, 2).try_cast("bigint")
    minute = F.substring(text, 3, 2).try_cast("bigint")
    return text, hour, minute


def clock_label(text: Column) -> Column:
    """``HH:MM:SS`` from six clock characters, null when not a valid time."""
    hour = F.substring(text, 1, 2).try_cast("int")
    minute = F.substring(text, 3, 2).try_cast("int")
    second = F.substring(text, 5, 2).try_cast("int")
    valid = (hour.between(0, 23)) & (minute.between(0, 59)) & (second.between(0, 59))
    label = F.concat_ws(":", F.substring(text, 1, 2), F.substring(text, 3, 2), F.substring(text, 5, 2))
    return F.when(valid, label)


def quarter_label(hour: Column, minute: Column, minutes: int = 15) -> Column:
    """``H:MM`` label of the bucket of ``minutes`` holding the time.

    The hour is not padded (``7:00``, ``9:45``); a minute above 59 gives null.
    """
    bucket = (F.floor(minute / F.lit(minutes)) * F.lit(minutes)).cast("int")
    label = F.concat(hour.cast("string"), F.lit(":"), F.lpad(bucket.cast("string"), 2, "0"))
    return F.when(minute.between(0, 59), label)
