"""Column expressions reused across jobs.  All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from proplens.functions.columns import (
    city_token,
    guarded_corr,
    is_over_cap,
    nan_to_null,
    positive_log,
    unix_day,
)

__all__ = [
    "city_token",
    "guarded_corr",
    "is_over_cap",
    "nan_to_null",
    "positive_log",
    "unix_day",
]
