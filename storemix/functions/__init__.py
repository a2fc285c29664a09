"""Column expressions shared by the operators, all built-in Spark functions."""

from storemix.functions.expressions import (
    any_flag,
    capitalize_words,
    clock_parts,
    month_start,
    quarter_label,
    signed_count,
    ticket_id,
)

__all__ = [
    "any_flag",
    "capitalize_words",
    "clock_parts",
    "month_start",
    "quarter_label",
    "signed_count",
    "ticket_id",
]
