"""Column expressions used by the loaders; all run inside Spark's codegen."""

from tablesmith.functions.conversions import (
    date_or_sentinel,
    date_with_format,
    datetime_to_date,
    to_double_or_zero,
    to_int_or_zero,
)

__all__ = [
    "date_or_sentinel",
    "date_with_format",
    "datetime_to_date",
    "to_double_or_zero",
    "to_int_or_zero",
]
