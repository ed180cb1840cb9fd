"""Cleaning of raw item category labels (``dim_item.desc``).

The raw label looks like ``Group - Sub``, sometimes with a list marker in front
(``a. ``), outer spaces, or both. The cleaned category is produced by three
steps applied once, in order: trim ASCII spaces, strip one leading marker,
collapse every `` - `` into a single space. NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One leading list marker: a lower-case ASCII letter, any one character, a space.
# The middle character is deliberately "any" (so "an apple" loses "an "), and
# (?s) lets it be a line break too.
LIST_MARKER_PATTERN = r"(?s)^[a-z]. "

# The separator between group and sub-group in a raw label.
GROUP_SEPARATOR = " - "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing ASCII spaces (U+0020 only)."""
    return F.trim(_col(c), F.lit(" "))


def strip_list_marker(c: str | Column, pattern: str = LIST_MARKER_PATTERN) -> Column:
    """Remove one leading list marker such as ``a. `` or ``b) ``."""
    return F.regexp_replace(_col(c), pattern, "")


def collapse_separator(c: str | Column, separator: str = GROUP_SEPARATOR) -> Column:
    """Replace every literal separator, left to right without overlap, by one space."""
    return F.replace(_col(c), F.lit(separator), F.lit(" "))


def clean_category(c: str | Column = "desc") -> Column:
    """The cleaned item category of a raw label: trim, strip marker, collapse."""
    return collapse_separator(strip_list_marker(trim_spaces(c)))
