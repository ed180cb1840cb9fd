"""Column expressions. Each returns a ``Column`` and runs inside whole-stage codegen."""

from martflow.functions.dates import date_from_parts, utc_date
from martflow.functions.labels import (
    clean_category,
    collapse_separator,
    strip_list_marker,
    trim_spaces,
)
from martflow.functions.scoring import guarded_percent

__all__ = [
    "clean_category",
    "collapse_separator",
    "date_from_parts",
    "guarded_percent",
    "strip_list_marker",
    "trim_spaces",
    "utc_date",
]
