"""Column-level building blocks shared by batch and streaming operators."""

from jobscope.functions.columns import (
    avg_as_float,
    duration_days,
    format_two_decimals,
    fold_name,
    has_location,
    is_open,
    is_remote,
    leading_date,
    split_skills,
)

__all__ = [
    "avg_as_float",
    "duration_days",
    "format_two_decimals",
    "fold_name",
    "has_location",
    "is_open",
    "is_remote",
    "leading_date",
    "split_skills",
]
